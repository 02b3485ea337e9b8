"""Wordings by which texts name their licence: short statements, headers of source files, and full licences."""

from __future__ import annotations

from pathlib import Path

#: Names by which short statements call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "MIT open source license", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
    "BSD": ["BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0", "MPL-2.0 License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 license", "Creative Commons Zero license", "Creative Commons CC0 license", "CC0 license"],
    "Unlicense": ["Unlicense license"],
} | {
    f"{short}-{version}": [
        *(f"GNU {kind}General Public License{by}{version[:length]}" for by in (", version ", " v", " ") for length in (1, 3)),
        *(f"{mark}{short}{by}{version[:length]}" for mark in ("", "GNU ") for by in (" v", "v", "-", " ", " version ") for length in (1, 3)),
        *(f"{short}{by}{version[:length]} license" for by in ("v", "-", " v") for length in (1, 3))]
    for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("3.0",))) for version in versions
} | {
    f"CC-{short}-4.0": [f"CC {short} 4.0", f"CC-{short} 4.0", f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} 4.0 License"]
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}
#: What comes before "under the" and a name that is too short to be told by itself.
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "shared", "covered"]

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the Free "
        "Software Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the "
        "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        "PARTICULAR PURPOSE. See the GNU {0} for more details.")
_GRANT = ("{0} the GNU {1} as published by the Free Software Foundation{2} either version {3} of the License")
_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
          "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
          "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
          "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
        "met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
              "this software without specific prior written permission.")
HEADERS = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            f"of the Software. {_AS_IS}"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
            "above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD_NAMES),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You '
                   "may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
                "public domain worldwide. This software is distributed without any warranty."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
                  "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    *((name, form.format(*words)) for name, title, version in (
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"))
      for form, words in ((_GNU, (title, version)), (_GRANT, ("under the terms of", title, ",", version)))),
]


def _statements(name: str) -> list[str]:
    """Statements of five words or more that end with a licence's name."""
    out = [f"terms of the {name}"]
    for article in ("", "the ", "a "):
        end = f"under {article}{name}"
        out += [end] if len(end.split()) >= 5 else [f"{verb} {end}" for verb in VERBS]
    return [x for x in out if len(x.split()) >= 5]


def wordings() -> list[tuple[str, str]]:
    """(licence, wording) of all statements, headers and full texts."""
    short = [(licence, text) for licence, names in NAMES.items() for name in names for text in _statements(name)]
    full = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    return short + HEADERS + full
