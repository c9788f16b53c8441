"""Texts that grant or state a licence, by SPDX identifier (public licence notices)."""

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "BSD-3-Clause": [_BSD + _BSD_NAMES + _BSD_DISCLAIMER],
    "BSD-2-Clause": [_BSD + _BSD_DISCLAIMER],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
}

# Words that tell related licences apart: a notice has the same ones as its template.
TELLING = frozenset(
    "mit apache gnu gpl lgpl agpl gplv2 gplv3 lgplv2 lgplv3 agplv3 lesser library affero bsd isc mozilla mpl eclipse epl boost bsl "
    "zlib unlicense cc cc0 zero by nc sa nd "
    "attribution noncommercial sharealike noderivatives noderivs endorse".split()
)
# These are also common words, so that a notice may hold them without its template.
COMMON = frozenset(["by", "library", "zero", "attribution", "endorse"])

_GNU = {"GPL": "", "LGPL": "Lesser ", "AGPL": "Affero "}
_CREATIVE = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _add(name: str, *texts: str) -> None:
    known = NOTICES.setdefault(name, [])
    known.extend(t for t in texts if t not in known)


# Version and date at the head of each licence text.
_HEADS = {
    ("GPL", "2.0"): "June 1991 Copyright (C) 1989, 1991",
    ("GPL", "3.0"): "29 June 2007 Copyright (C) 2007",
    ("LGPL", "2.1"): "February 1999 Copyright (C) 1991, 1999",
    ("LGPL", "3.0"): "29 June 2007 Copyright (C) 2007",
    ("AGPL", "3.0"): "19 November 2007 Copyright (C) 2007",
}
for (_short, _version), _date in _HEADS.items():
    _long, _number = f"GNU {_GNU[_short]}General Public License", _version.removesuffix(".0")
    _add(
        f"{_short}-{_version}",
        f"This work is licensed under the {_long}, version {_number}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_long} as published by "
        f"the Free Software Foundation, either version {_number} of the License, or (at your option) any later version.",
        f"Licensed under the {_long} v{_number}.",
        f"{_long} Version {_number}, {_date} Free Software Foundation, Inc.",
        f"Licensed under the {_short} v{_number}.",
        f"Licensed under the {_short}v{_number}.",
    )
for _version in ("4.0", "3.0", "2.5", "2.0"):
    for _short, _long in _CREATIVE.items():
        _kind = "International" if _version == "4.0" else "Unported" if _version == "3.0" else "Generic"
        _add(
            f"CC-{_short}-{_version}",
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under a Creative Commons {_long} {_version} {_kind} License.",
            f"Creative Commons {_long} {_version} {_kind} License.",
        )
_add("CC0-1.0", "Licensed under CC0 1.0.", "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal.")
_add(
    "MPL-2.0",
    "Licensed under the Mozilla Public License, version 2.0.",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
    "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
)
_add("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0.")
_add("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0.")
_add("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.")
_add(
    "Unlicense",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
    "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
    "non-commercial, and by any means.",
)
_add(
    "Zlib",
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
    "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
    "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
)
_add("MIT", "MIT License Copyright (c)", "Licensed under the MIT License.")
# The tag that source files carry; identifiers are the keys.
for _name in NOTICES:
    _add(_name, f"SPDX-License-Identifier: {_name}")
