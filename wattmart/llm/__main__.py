"""CLI entry point for corpus jobs: ``python -m wattmart.llm <job> <input_dir> [options]``."""

import sys

from wattmart.cli import main
from wattmart.llm.byte_bpe import token_round_trip
from wattmart.llm.compression_bands import document_quality
from wattmart.llm.language import document_languages
from wattmart.llm.licences import document_licences
from wattmart.llm.near_duplicates import near_duplicate_classes
from wattmart.llm.packing import packing_plan
from wattmart.llm.sanitisation import personal_data_spans
from wattmart.llm.url_filter import url_verdicts

JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        document_languages,
        document_quality,
        document_licences,
        near_duplicate_classes,
        personal_data_spans,
        token_round_trip,
        packing_plan,
    )
}

if __name__ == "__main__":
    sys.exit(main(offered=JOBS))
