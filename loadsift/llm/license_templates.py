"""Default licence text and notice templates for licence scanning."""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a licence's text. A match must contain all `key_phrases`, which rule out similar licences."""

    license: str
    category: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Standard licence texts and headers, without their copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# GNU licences: SPDX id -> (name, version).
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
# Creative Commons licences: code -> (name, category).
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}


def build_notice_templates(
    license_id: str, category: str, name: str, *key_phrases: str
) -> list[LicenseTemplate]:
    """Build templates for a licence's common one-line notices. If no `key_phrases` are given, `name` is used."""
    prefixes = ("licensed under", "released under", "under the terms of")
    return [
        LicenseTemplate(
            license_id, category, f"{prefix} {name}", key_phrases or (name,)
        )
        for prefix in prefixes
    ]


def read_templates(directory: str | Path) -> list[LicenseTemplate]:
    """Read full licence texts from UTF-8 files at `<directory>/<category>/<licence id>.txt`.

    The files are read on the driver, so executors don't need access to them.
    """
    files = sorted(Path(directory).glob("*/*.txt"))
    if not files:
        raise FileNotFoundError(
            f"{directory} holds no file <category>/<licence id>.txt"
        )
    return [
        LicenseTemplate(file.stem, file.parent.name, file.read_text("utf-8"))
        for file in files
    ]


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common licences, identified by SPDX id.

    Each is categorised as `public-domain`, `permissive`, `copyleft` or `restricted`.
    """
    templates = [
        LicenseTemplate("MIT", "permissive", _MIT),
        LicenseTemplate("ISC", "permissive", _ISC),
        LicenseTemplate(
            "BSD-2-Clause", "permissive", _BSD_CONDITIONS + _BSD_DISCLAIMER
        ),
        LicenseTemplate(
            "BSD-3-Clause",
            "permissive",
            _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
            ("endorse",),
        ),
        LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER, ("Apache",)),
        LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_HEADER, ("Mozilla",)),
        LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
        ),
        *build_notice_templates("MIT", "permissive", "the MIT License", "MIT"),
        *build_notice_templates("ISC", "permissive", "the ISC License", "ISC"),
        *build_notice_templates(
            "BSD-2-Clause", "permissive", "the BSD 2-Clause License", "BSD 2"
        ),
        *build_notice_templates(
            "BSD-3-Clause", "permissive", "the BSD 3-Clause License", "BSD 3"
        ),
        *build_notice_templates(
            "Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache", "2"
        ),
        *build_notice_templates(
            "Apache-2.0", "permissive", "the Apache License 2.0", "Apache", "2"
        ),
        *build_notice_templates(
            "MPL-2.0", "copyleft", "the Mozilla Public License 2.0", "Mozilla", "2"
        ),
        *build_notice_templates("CC0-1.0", "public-domain", "CC0 1.0", "CC0"),
    ]
    for license_id, (name, version) in _GNU.items():
        key_phrases = name, f"version {version}"
        templates.append(
            LicenseTemplate(
                license_id,
                "copyleft",
                _GNU_HEADER.format(name=name, version=version),
                key_phrases,
            )
        )
        templates += build_notice_templates(
            license_id, "copyleft", f"the {name}, version {version}", *key_phrases
        )
        templates += build_notice_templates(
            license_id, "copyleft", f"the {name} v{version}"
        )
    for code, (name, category) in _CREATIVE_COMMONS.items():
        license_id = f"CC-{code}-4.0"
        templates += build_notice_templates(license_id, category, f"CC {code} 4.0")
        templates += build_notice_templates(
            license_id,
            category,
            f"a Creative Commons {name} 4.0 International License",
            f"{name} 4.0",
        )
    return templates
