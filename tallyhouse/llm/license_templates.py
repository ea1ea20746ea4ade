"""Text templates for common public licences and their notices, by SPDX identifier."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class Template(NamedTuple):
    """A reference text or notice that identifies a licence."""

    license: str
    category: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

_CREATIVE_COMMONS = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]


def read_templates(template_dir: str | Path) -> list[Template]:
    """Load templates from ``CATEGORY/LICENSE.txt`` files, to extend or replace the built-in templates.

    The files are read on the driver and serialised with the tasks, so executors don't need access to them.
    """
    files = sorted(Path(template_dir).glob("*/*.txt"))
    if not files or any(file.parent.name not in CATEGORIES for file in files):
        raise ValueError(
            f"{template_dir} must hold .txt files in subfolders named {', '.join(CATEGORIES)}"
        )
    return [
        Template(file.stem, file.parent.name, file.read_text(encoding="utf-8"))
        for file in files
    ]


def _license_templates(
    spdx_id: str, category: str, names: list[str], *texts: str
) -> Iterator[Template]:
    """Build templates for a licence's texts, its SPDX tag, and one-line notices for each of its names."""
    notices = [
        f"{prefix} {name}"
        for name in names
        for prefix in ("Licensed under", "Licensed under the terms of")
    ]
    return (
        Template(spdx_id, category, text)
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}", *notices)
    )


def _common_templates() -> Iterator[Template]:
    yield from _license_templates("MIT", PERMISSIVE, ["the MIT License"], _MIT)
    yield from _license_templates("ISC", PERMISSIVE, ["the ISC License"], _ISC)
    for clauses, conditions in (
        (2, _BSD_CONDITIONS),
        (3, f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT}"),
    ):
        names = [f"the BSD {clauses}-Clause License"]
        yield from _license_templates(
            f"BSD-{clauses}-Clause",
            PERMISSIVE,
            names,
            f"{conditions} {_BSD_DISCLAIMER}",
        )
    names = [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ]
    yield from _license_templates("Apache-2.0", PERMISSIVE, names, _APACHE_HEADER)
    yield from _license_templates(
        "MPL-2.0", COPYLEFT, ["the Mozilla Public License 2.0"], _MOZILLA_HEADER
    )
    for spdx_id, name, version in _GNU_LICENSES:
        names = [f"the {name}, version {version}", f"the {name} v{version}"]
        yield from _license_templates(
            spdx_id, COPYLEFT, names, _GNU_HEADER.format(name=name, version=version)
        )
    for code, name, category in _CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            names = [
                f"CC {code} {version}",
                *(f"{word} Creative Commons {name} {version}" for word in ("a", "the")),
            ]
            yield from _license_templates(f"CC-{code}-{version}", category, names)
    yield from _license_templates(
        "CC0-1.0",
        PUBLIC_DOMAIN,
        ["CC0 1.0"],
        "CC0 1.0 Universal Public Domain Dedication",
    )
    unlicense_notice = (
        "This is free and unencumbered software released into the public domain."
    )
    yield from _license_templates(
        "Unlicense", PUBLIC_DOMAIN, ["the Unlicense"], unlicense_notice
    )
    yield Template(
        "LicenseRef-All-Rights-Reserved", PROPRIETARY, "All rights reserved."
    )


COMMON_TEMPLATES = tuple(_common_templates())
