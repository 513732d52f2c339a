"""Known licence sentences and the ordered rules that make a licence of them."""

from __future__ import annotations

# Sentences by identifier, as a text is split: at full stops and colons before white space.
# Case, punctuation and white space do not count.
SENTENCES = {
    "mit-name": ["Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)", "MIT License",
                 "This project is licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                  "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
                  "is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "mit-warranty": ["THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
                     "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."],
    "mit-liability": ["IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
                      "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
                      "IN THE SOFTWARE."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                  "conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                   "disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                    "derived from this software without specific prior written permission."],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\");",
                      "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-name": ["This work is licensed under the GNU General Public License, version 3."],
    "gpl-2-name": ["This work is licensed under the GNU General Public License, version 2."],
    "gpl-grant-3": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-grant-2": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "gpl-hope": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                 "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
                 "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                 "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "lgpl-3-name": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "lgpl-2.1-name": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "agpl-3-name": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "lgpl-grant-3": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl-grant-2.1": [f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                       "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
                       for what in ("library", "program")],
    "agpl-grant-3": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "epl-2-name": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
                   f"available at {address}" for address in ("https://www.eclipse.org/legal/epl-2.0/", "http://www.eclipse.org/legal/epl-2.0")],
    "epl-1-name": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which "
                   "accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "cc0-name": ["Licensed under CC0 1.0.", "This work is licensed under CC0 1.0.", "This work is licensed under CC0 1.0 Universal."],
    "cc0-waiver": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                   "software to the public domain worldwide."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
    "unlicense-use": ["Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
                      "a compiled binary, for any purpose, commercial or non-commercial, and by any means."],
    "boost-name": ["Distributed under the Boost Software License, Version 1.0."],
    "mpl-2-name": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."],
    "cc-by-nc-4-name": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.",
                        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa-4-name": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0.",
                        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-4-name": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}

# Licences by SPDX identifier, each with the sequences of sentences that state it.
# Where several match from one sentence on, the longest counts.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "mit-warranty", "mit-liability"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("Apache-2.0", ["apache-2-name", "apache-copy"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-2.0-only", ["gpl-2-name"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("GPL-3.0-or-later", ["gpl-grant-3", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("GPL-2.0-or-later", ["gpl-grant-2", "gpl-hope"]),
    ("LGPL-3.0-only", ["lgpl-3-name"]),
    ("LGPL-2.1-only", ["lgpl-2.1-name"]),
    ("AGPL-3.0-only", ["agpl-3-name"]),
    ("LGPL-3.0-or-later", ["lgpl-grant-3"]),
    ("LGPL-3.0-or-later", ["lgpl-grant-3", "gpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl-grant-2.1"]),
    ("LGPL-2.1-or-later", ["lgpl-grant-2.1", "gpl-hope"]),
    ("AGPL-3.0-or-later", ["agpl-grant-3"]),
    ("AGPL-3.0-or-later", ["agpl-grant-3", "gpl-hope"]),
    ("EPL-2.0", ["epl-2-name"]),
    ("EPL-1.0", ["epl-1-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Unlicense", ["unlicense-grant", "unlicense-use"]),
    ("BSL-1.0", ["boost-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
]
