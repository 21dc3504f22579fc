"""Default templates for licence detection: licence texts, file headers and one-line notices."""

from __future__ import annotations

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = ("public domain", "permissive", "copyleft", "restricted", "proprietary")


class Template(NamedTuple):
    """Reference text that identifies a licence. A licence may have several templates.

    Regardless of similarity, a passage matches only if it contains every regex in ``needs``. The
    patterns are applied to lowercased text with the spelling normalised to 'license'.
    """

    licence: str
    family: str
    text: str
    needs: tuple[str, ...] = ()


# Licence names as they appear in notices, keyed by family and identifier.
_LICENCE_NAMES = {
    "public domain": {
        "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
        "Unlicense": ("the Unlicense",),
    },
    "permissive": {
        "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
        "BSD-2-Clause": ("the BSD 2-Clause License",),
        "BSD-3-Clause": ("the BSD 3-Clause License",),
        "BSL-1.0": ("the Boost Software License, Version 1.0",),
        "ISC": ("the ISC License",),
        "MIT": ("the MIT License",),
    },
    "copyleft": {
        "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
        "EPL-2.0": ("the Eclipse Public License 2.0",),
        "GFDL": ("the GNU Free Documentation License",),
        "GPL": ("the GNU General Public License",),
        "GPL-2.0": ("the GNU General Public License, version 2",),
        "GPL-3.0": ("the GNU General Public License, version 3",),
        "LGPL": ("the GNU Lesser General Public License",),
        "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    },
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

# Words in a licence name that don't distinguish it from other licences.
_OPTIONAL_WORDS = {"a", "the", "license", "version", "unported", "international"}

# Bigrams ignore punctuation, so they can't tell a field label from a sentence ending in 'license'.
_FIELD_LABEL_PATTERN = r"^license\W*[:=]"

# Creative Commons licences as (abbreviation, name, family).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
    FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

# Published text for short licences and the standard file header for long ones.
_LICENCE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
    WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
    CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "MIT": """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
    PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
    ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
    ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
    SOFTWARE.""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def _build_name_patterns(name: str) -> tuple[str, ...]:
    words = re.findall(r"[a-z0-9]+", name.lower())
    return tuple(
        rf"(?<![^\W_]){word}(?![^\W_])" for word in words if word not in _OPTIONAL_WORDS
    )


def _build_short_notices(
    licence: str, names: tuple[str, ...]
) -> dict[str, tuple[str, ...]]:
    """Map each 'under the terms of <name>' and 'License: <name>' notice to its required patterns.

    The name is required because 'under the terms of the' alone would score high enough to match
    a notice with a short name.
    """
    base_names = [re.sub("^(the|a) ", "", name) for name in names]
    base_names += [re.sub(", [Vv]ersion", "", name) for name in base_names]
    aliases = [*base_names, licence]
    notices = {
        f"License: {name}": (_FIELD_LABEL_PATTERN, *_build_name_patterns(name))
        for name in aliases
    }
    for name in (
        *names,
        *(f"the {name}" for name in base_names),
        f"the {licence} License",
    ):
        # Require 'license' for unversioned names, e.g. to tell MIT's licence from its other terms.
        keyword_patterns = () if re.search("[0-9]", name) else ("license",)
        notices[f"under the terms of {name}"] = (
            *_build_name_patterns(name),
            *keyword_patterns,
        )
    return notices


def default_templates() -> list[Template]:
    """Return templates for the built-in texts and headers, and all notice variants of each name."""
    licence_entries = [
        (licence, family, names)
        for family, licences in _LICENCE_NAMES.items()
        for licence, names in licences.items()
    ] + [
        (
            f"CC-{code}-{version}",
            family,
            (
                f"CC {code} {version}",
                f"a Creative Commons {name} {version} {scope} License",
            ),
        )
        for code, name, family in _CREATIVE_COMMONS
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    ]
    templates = [Template("All-Rights-Reserved", "proprietary", "All rights reserved")]
    for licence, family, names in licence_entries:
        texts = [f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in names]
        texts += [f"SPDX-License-Identifier: {licence}", _LICENCE_TEXTS.get(licence)]
        templates += [Template(licence, family, text) for text in texts if text]
        notices = _build_short_notices(licence, names).items()
        templates += [
            Template(licence, family, text, patterns) for text, patterns in notices
        ]
    return templates
