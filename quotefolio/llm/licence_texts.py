"""A built-in catalogue of licence texts and notices, keyed by SPDX identifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from quotefolio.llm.licences import build_catalogue

# The usual names of common licences.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
}

# Templates for common one-line notices. Each is expanded with every name and identifier above.
NOTICES = [
    "Distributed under {}.",
    "Licensed under {}.",
    "Released under {}.",
    "SPDX-License-Identifier: {}",
    "This project is licensed under {}.",
    "This work is licensed under {}.",
]

# The published wording of the short licences and of standard headers.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

ALL_RIGHTS_RESERVED = "All rights reserved."

# Each licence's text and the optional titles that may precede it.
TEXTS = {
    "Apache-2.0": (APACHE_HEADER, []),
    "BSD-2-Clause": (
        BSD_CONDITIONS + BSD_DISCLAIMER,
        ["BSD 2-Clause License", ALL_RIGHTS_RESERVED],
    ),
    "BSD-3-Clause": (
        BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER,
        ["BSD 3-Clause License", ALL_RIGHTS_RESERVED],
    ),
    "GPL-2.0-or-later": (GPL_HEADER.format(2), []),
    "GPL-3.0-or-later": (GPL_HEADER.format(3), []),
    "ISC": (ISC, ["ISC License"]),
    "LicenseRef-All-Rights-Reserved": (ALL_RIGHTS_RESERVED, []),
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
}

# Digests of the long licences, computed by ``build_catalogue`` from the full texts Debian ships.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
    "Artistic-1.0-Perl": "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    "CC0-1.0": "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f",
    "GFDL-1.2": "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    "GFDL-1.3": "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    "GPL-1.0": "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
    "GPL-2.0": "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    "GPL-3.0": "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
    "LGPL-2.0": "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    "LGPL-2.1": "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    "LGPL-3.0": "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    "MPL-1.1": "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3",
    "MPL-2.0": "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",
}


def known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``digest`` for every built-in licence text and notice."""
    rows = [
        (licence, f"{title}\n{text}")
        for licence, (text, titles) in TEXTS.items()
        for title in ["", *titles]
    ]
    rows += [
        (licence, notice.format(name))
        for licence, names in NAMES.items()
        for name in [licence, *names]
        for notice in NOTICES
    ]
    texts = pa.table(list(zip(*rows, strict=True)), ["licence", "text"])
    digests = pa.table(
        {"licence": [*LONG_TEXT_DIGESTS], "digest": [*LONG_TEXT_DIGESTS.values()]}
    )
    return build_catalogue(spark.createDataFrame(texts)).union(
        spark.createDataFrame(digests)
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Build a catalogue from files named ``<identifier>.txt``, as in the SPDX licence list."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    licence = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(
        files.select(licence.alias("licence"), col("value").alias("text"))
    )
