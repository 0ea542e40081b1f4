"""Default license texts and notices for license scanning, keyed by SPDX identifier."""

from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice. Braces mark required phrases that distinguish similar licenses."""

    license: str
    text: str


# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = ("licensed under", "released under", "distributed under")

# Common names for each license.
_LICENSE_NAMES = {
    "MIT": ("the {MIT} License",),
    "ISC": ("the {ISC} License",),
    "Apache-2.0": ("the {Apache} License, Version {2}.0", "the {Apache 2}.0 License"),
    "BSD-2-Clause": ("the {BSD 2}-Clause License",),
    "BSD-3-Clause": ("the {BSD 3}-Clause License",),
    "MPL-2.0": ("the {Mozilla} Public License, version {2}.0",),
    "GPL-2.0": ("the {GNU General} Public License, version {2}",),
    "GPL-3.0": ("the {GNU General} Public License, version {3}",),
    "LGPL-3.0": ("the {GNU Lesser} General Public License, version {3}",),
    "AGPL-3.0": ("the {GNU Affero} General Public License, version {3}",),
    "CC0-1.0": ("{CC0} 1.0",),
    "CC-BY-4.0": (
        "{CC BY 4}.0",
        "a Creative Commons {Attribution 4}.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "{CC BY-SA 4}.0",
        "a Creative Commons {Attribution-ShareAlike 4}.0 License",
    ),
    "CC-BY-ND-4.0": (
        "{CC BY-ND 4}.0",
        "a Creative Commons {Attribution-NoDerivatives 4}.0 License",
    ),
    "CC-BY-NC-4.0": (
        "{CC BY-NC 4}.0",
        "a Creative Commons {Attribution-NonCommercial 4}.0 License",
    ),
    "CC-BY-NC-SA-4.0": ("{CC BY-NC-SA 4}.0",),
    "CC-BY-NC-ND-4.0": ("{CC BY-NC-ND 4}.0",),
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {{GNU {kind}General}} Public License as published by the Free Software Foundation,
either {{version {version}}} of the License, or (at your option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to {endorse or promote} products derived from this software without specific prior
written permission."""

# Grant clauses and standard headers from the licenses themselves.
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, {provided that} the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE}",
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
        {2}.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(kind="", version=2),
    "GPL-3.0": _GNU_HEADER.format(kind="", version=3),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser ", version=3),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero ", version=3),
    "Unlicense": "This is free and {unencumbered} software released into the {public domain}.",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
}

TEMPLATES = (
    *(LicenseTemplate(license, text) for license, text in _LICENSE_TEXTS.items()),
    *(
        LicenseTemplate(license, f"{prefix} {name}")
        for license, names in _LICENSE_NAMES.items()
        for prefix, name in product(_NOTICE_PREFIXES, names)
    ),
)
