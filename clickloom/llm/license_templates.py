"""Templates for license detection: the standard texts, headers and one-line notices of public licenses."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Identifier for the phrase that ends a copyright line. On its own it grants no rights.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Licenses whose full official text is bundled in ``license_texts``, by category.
FULL_TEXT_LICENSES = {
    "public_domain": ("CC0-1.0",),
    "permissive": ("Apache-2.0",),
    "copyleft": (
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ),
}


@dataclass(frozen=True)
class Template:
    """A reference text used to detect a license.

    ``keywords`` distinguish it from similar templates, for example by name or version; a match must align all of
    them. The first non-numeric keyword anchors the search, so it should be rare in prose. A template whose text is
    distinctive as a whole needs no keywords, and then matches regardless of which words were edited.
    """

    license: str
    category: str
    keywords: str
    text: str


NOTICE_FORMS = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
)

# Creative Commons license elements, and the category of each combination.
CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}

# GNU licenses as (short name, qualifier before "General Public License", versions).
GNU_LICENSES = (
    ("GPL", "", ("2", "3")),
    ("LGPL", "Library", ("2",)),
    ("LGPL", "Lesser", ("2.1", "3")),
    ("AGPL", "Affero", ("3",)),
)

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""

MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as
published by the Free Software Foundation, either version {} of the License
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> list[Template]:
    return [
        Template("MIT", "permissive", "", MIT_GRANT),
        Template("MIT", "permissive", "", MIT_GRANT + MIT_DISCLAIMER),
        Template("ISC", "permissive", "", ISC_GRANT),
        Template("BSD-2-Clause", "permissive", "", BSD_TWO_CLAUSES),
        Template("BSD-3-Clause", "permissive", "", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
        Template("BSD-2-Clause", "permissive", "", BSD_TWO_CLAUSES + BSD_DISCLAIMER),
        Template(
            "BSD-3-Clause",
            "permissive",
            "",
            BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
        ),
        *(
            Template(name, category, "", whole_text(name))
            for category, names in FULL_TEXT_LICENSES.items()
            for name in names
        ),
        Template("Apache-2.0", "permissive", "apache 2.0", APACHE_HEADER),
        Template("MPL-2.0", "copyleft", "mozilla 2.0", MOZILLA_HEADER),
        Template("Unlicense", "public_domain", "unencumbered", UNLICENSE_GRANT),
        Template(ALL_RIGHTS_RESERVED, "proprietary", "reserved", "All rights reserved"),
        *_notice_templates("MIT", "permissive", "mit", "MIT License"),
        *_notice_templates("ISC", "permissive", "isc", "ISC License"),
        *_notice_templates(
            "BSD-2-Clause", "permissive", "bsd 2", "BSD 2-Clause License"
        ),
        *_notice_templates(
            "BSD-3-Clause", "permissive", "bsd 3", "BSD 3-Clause License"
        ),
        *_notice_templates(
            "Apache-2.0", "permissive", "apache 2.0", "Apache License, Version 2.0"
        ),
        *_notice_templates(
            "MPL-2.0", "copyleft", "mozilla 2.0", "Mozilla Public License 2.0"
        ),
        *_notice_templates("CC0-1.0", "public_domain", "cc0", "CC0 1.0"),
        *_gnu_templates(),
        *_creative_commons_templates(),
    ]


def whole_text(license: str) -> str:
    return (
        files(__package__)
        .joinpath("license_texts", f"{license}.txt")
        .read_text(encoding="utf-8")
    )


def _notice_templates(
    license: str, category: str, keywords: str, display_name: str
) -> Iterator[Template]:
    yield Template(
        license, category, f"spdx {license}", f"SPDX-License-Identifier: {license}"
    )
    for form in NOTICE_FORMS:
        yield Template(license, category, keywords, form.format(display_name))


def _gnu_templates() -> Iterator[Template]:
    for short_name, qualifier, versions in GNU_LICENSES:
        for version in versions:
            license = f"{short_name}-{float(version)}"
            keywords = f"gnu {qualifier} {version}"
            yield Template(
                license,
                "copyleft",
                f"{qualifier} {version}",
                GNU_HEADER.format(qualifier, version),
            )
            yield from _notice_templates(
                license,
                "copyleft",
                keywords,
                f"GNU {qualifier} General Public License, version {version}",
            )


def _creative_commons_templates() -> Iterator[Template]:
    for code, category in CC_CATEGORIES.items():
        name = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
        for version in ("3.0", "4.0"):
            license = f"CC-{code}-{version}"
            short_name = f"CC {code} {version}"
            long_name = f"Commons {name} {version}"
            yield Template(license, category, short_name, short_name)
            yield Template(
                license, category, short_name, f"Licensed under {short_name}"
            )
            yield Template(license, category, long_name, f"Creative {long_name}")
