"""Full texts, standard headers and titles of common licenses, keyed by SPDX identifier."""

from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple


class Notice(NamedTuple):
    """A reference wording for a license. Matching ignores case, punctuation and line breaks.

    Words in <angle> or [square] brackets are placeholders, such as a copyright holder or year. `kind` is 'terms' for
    a full text or header, 'title' for a reference by name, or 'opening' for a text's first words (inconclusive alone).
    """

    license: str
    wording: str
    kind: str = "title"


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Every notice contains one of these keywords. They are matched case-insensitively to find candidate regions.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights\s+reserved|permi[st]|redistribut|public\s+domain|software|warrant|damage|cc[\s-]by|cc0"

# Titles used to refer to licenses, as in "released under the MIT License".
TITLES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": [
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# GNU licenses as (SPDX identifier, name, version).
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# Creative Commons license conditions, mapped from abbreviation to full name.
CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard per-file license headers.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        <http://www.apache.org/licenses/LICENSE-2.0> Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at <https>://mozilla.org/MPL/2.0""",
}
GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of {title} as published by
    the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    <This program> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
    implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See {title} for more details"""

# Text after this marker explains how to apply the license and is often omitted from copies.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

OPENING_WORDS = 18


def load_full_text_notices(directory: Traversable) -> list[Notice]:
    """Load full-text, terms-only and opening notices from a directory of `<identifier>.txt` files."""
    notices = []
    for file in sorted(directory.iterdir(), key=lambda file: file.name):
        identifier, text = (
            file.name.removesuffix(".txt"),
            file.read_text("utf-8").strip(),
        )
        terms = "".join(text.partition(END_OF_TERMS)[:2])
        notices += [
            Notice(identifier, wording, "terms")
            for wording in dict.fromkeys([text, terms])
        ]
        notices.append(
            Notice(identifier, " ".join(text.split()[:OPENING_WORDS]), "opening")
        )
    return notices


def _build_standard_notices() -> tuple[Notice, ...]:
    titles, headers = dict(TITLES), dict(HEADERS)
    for identifier, name, version in GNU_LICENSES:
        title = f"the GNU {name} Public License"
        headers[identifier] = GNU_HEADER.format(title=title, version=version)
        titles[identifier] = [
            f"{title}, version {version}",
            f"{title} as published by the Free Software Foundation, either version {version} of the License",
        ]
    for code, full_name in CREATIVE_COMMONS_CONDITIONS.items():
        titles[f"CC-{code}-4.0"] = [
            f"CC {code} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
    title_notices = [
        Notice(identifier, f"{prefix} {title}")
        for identifier, names in titles.items()
        for title in names
        for prefix in ("under", "licensed under", "under the terms of")
    ]
    header_notices = [
        Notice(identifier, header, "terms") for identifier, header in headers.items()
    ]
    rights_reserved = Notice(ALL_RIGHTS_RESERVED, "All rights reserved")
    return (
        *title_notices,
        rights_reserved,
        *header_notices,
        *load_full_text_notices(files(__package__) / "license_texts"),
    )


STANDARD_NOTICES = _build_standard_notices()
