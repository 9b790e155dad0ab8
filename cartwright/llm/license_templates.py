"""Text templates for detecting common licenses, keyed by SPDX identifier."""

import re
from importlib.resources import files

PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version. This program is distributed in
    the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
    details. You should have received a copy of the GNU {kind} Public License along with this
    program."""

_BSD_TEXT = """
    All rights reserved. Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
    EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""

# Full text for short licenses, and the standard file header for long ones.
LICENSE_TEXTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version="3"),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version="3"),
    PROPRIETARY_LICENSE: "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
}

# Published texts of the long licenses. Older versions are included so that they are not
# misclassified as their successors.
FULL_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(
        (files(__package__) / "license_texts").iterdir(), key=lambda file: file.name
    )
}

_AFFERO_PREAMBLE = """
    Developers that use our General Public Licenses protect your rights with two steps: (1) assert
    copyright on the software, and (2) offer you this License which gives you legal permission to
    copy, distribute and/or modify the software. A secondary benefit of defending all users' freedom
    is that improvements made in alternate versions of the program, if they receive widespread use,
    become available for other developers to incorporate. Many developers of free software are
    heartened and encouraged by the resulting cooperation. However, in the case of software used on
    network servers, this result may fail to come about. The GNU General Public License permits
    making a modified version and letting the public access it on a server without ever releasing
    its source code to the public. The GNU Affero General Public License is designed specifically to
    ensure that, in such cases, the modified source code becomes available to the community. It
    requires the operator of a network server to provide the source code of the modified version
    running there to the users of that server. Therefore, public use of a modified version, on a
    publicly accessible server, gives the public access to the source code of the modified version.
    An older license, called the Affero General Public License and published by Affero, was designed
    to accomplish similar goals. This is a different license, not a version of the Affero GPL, but
    Affero has released a new version of the Affero GPL which permits relicensing under this
    license. """

_AFFERO_NETWORK_CLAUSE = """
    13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any
    other provision of this License, if you modify the Program, your modified version must
    prominently offer all users interacting with it remotely through a computer network (if your
    version supports such interaction) an opportunity to receive the Corresponding Source of your
    version by providing access to the Corresponding Source from a network server at no charge,
    through some standard or customary means of facilitating copying of software. This Corresponding
    Source shall include the Corresponding Source for any work covered by version 3 of the GNU
    General Public License that is incorporated pursuant to the following paragraph."""


def _build_approximate_agpl_text(gpl_text: str) -> str:
    """Apply the main AGPL changes to the GPL text. The result is not the exact published AGPL."""
    for pattern, replacement in [
        (r"GNU\s+General", "GNU Affero General"),
        ("GNU GENERAL", "GNU AFFERO GENERAL"),
        ("29 June", "19 November"),
        (
            r"(?s)To protect your rights, we need.*?(?=The precise terms)",
            _AFFERO_PREAMBLE,
        ),
        (r"13\. Use with the GNU.*", _AFFERO_NETWORK_CLAUSE),
        (r"(?s)If the program does terminal interaction.*?(?=You should also get)", ""),
        (
            r"(?s)The GNU Affero General Public License does not permit incorporating.*",
            "",
        ),
    ]:
        gpl_text = re.sub(pattern, replacement, gpl_text)
    return gpl_text


# (identifier, text) pairs. A license can have several templates.
TEMPLATES = [
    *LICENSE_TEXTS.items(),
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in _LICENSE_NAMES
    ),
    *(
        (identifier, f"{prefix} under {name}")
        for identifier, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("Licensed", "Released", "Distributed", "This work is licensed")
    ),
    *FULL_TEXTS.items(),
    ("AGPL-3.0", _build_approximate_agpl_text(FULL_TEXTS["GPL-3.0"])),
    # LGPL-3.0 only supplements the GPL, and the two often ship in the same file.
    ("LGPL-3.0", FULL_TEXTS["LGPL-3.0"] + FULL_TEXTS["GPL-3.0"]),
]
