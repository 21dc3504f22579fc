"""Parse the XML bodies of flow responses into nested columns.

Spark's ``from_xml`` accepts trailing content after the root element, doesn't expose the root tag
and only matches elements at a fixed depth. All three matter for ingestion, so a strict parser runs
over Arrow batches instead. It only extracts text; interpreting the values is left to Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import attrgetter
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

DOCUMENT_SCHEMA = """
    root string,
    first_text string,
    periods array<struct<
        start: string, resolution: string, positions: array<string>, quantities: array<string>
    >>
"""

# Maximum number of documents held in memory as Python objects at a time.
_BATCH_SIZE = 256


def _normalize_namespaces(root: ElementTree.Element) -> str:
    """Return the namespace shared by all tags, or strip mixed namespaces in place and return ''."""
    namespaces = {
        tag[: tag.rfind("}") + 1] for tag in set(map(attrgetter("tag"), root.iter()))
    }
    if len(namespaces) == 1:
        return namespaces.pop()
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return ""


def _parse_period(period: ElementTree.Element, namespace: str) -> tuple:
    intervals = period.findall(f"{namespace}timeInterval")
    starts = (interval.findtext(f"{namespace}start") for interval in intervals)
    points = period.findall(f"{namespace}Point")
    position_tag = f"{namespace}position"
    quantity_tag = f"{namespace}quantity"
    return (
        next((start for start in starts if start is not None), ""),
        period.findtext(f"{namespace}resolution", ""),
        [point.findtext(position_tag, "") for point in points],
        [point.findtext(quantity_tag, "") for point in points],
    )


def _parse_document(body: str | None) -> tuple | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    namespace = _normalize_namespaces(root)
    texts = ("".join(element.itertext()) for element in root.iter(f"{namespace}text"))
    periods = [
        _parse_period(period, namespace) for period in root.iter(f"{namespace}Period")
    ]
    return root.tag.removeprefix(namespace), next(texts, ""), periods


def parse_bodies(df: DataFrame) -> DataFrame:
    """Replace ``body`` with a parsed ``document``, null unless the body is well-formed XML.

    Namespaces and their prefixes are ignored, and missing elements become empty strings.
    """
    document_field = StructField("document", StructType.fromDDL(DOCUMENT_SCHEMA))
    arrow_type = to_arrow_type(document_field.dataType)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _BATCH_SIZE):
                chunk = batch.slice(offset, _BATCH_SIZE)
                documents = pa.array(
                    map(_parse_document, chunk["body"].to_pylist()), arrow_type
                )
                yield chunk.drop_columns("body").append_column("document", documents)

    return df.mapInArrow(
        parse_batches, StructType([*df.drop("body").schema, document_field])
    )
