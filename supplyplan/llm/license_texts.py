"""Known licenses: their names in notices, standard file headers, the full texts of short ones and digests of long ones."""

#: SPDX identifier, the names a notice may use for it, and its versions (empty: none is named).
NAMED = (
    ("MIT", ("MIT License", "MIT"), ("",)),
    ("ISC", ("ISC License",), ("",)),
    ("Apache-{}", ("Apache License", "Apache Software License"), ("2.0", "1.1")),
    ("BSD-2-Clause", ("BSD 2-Clause License", "Simplified BSD License"), ("",)),
    ("BSD-3-Clause", ("BSD 3-Clause License", "New BSD License", "Modified BSD License"), ("",)),
    ("GPL-{}", ("GNU General Public License", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    ("LGPL-{}", ("GNU Lesser General Public License", "GNU LGPL", "LGPL"), ("2.1", "3.0")),
    ("AGPL-{}", ("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    ("MPL-{}", ("Mozilla Public License", "MPL"), ("1.1", "2.0")),
    ("EPL-{}", ("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    ("CC-BY-{}", ("CC BY", "Creative Commons Attribution"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC-BY-SA-{}", ("CC BY-SA", "Creative Commons Attribution-ShareAlike"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC-BY-NC-{}", ("CC BY-NC", "Creative Commons Attribution-NonCommercial"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC-BY-ND-{}", ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC-BY-NC-SA-{}", ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC-BY-NC-ND-{}", ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"), ("2.0", "2.5", "3.0", "4.0")),
    ("CC0-{}", ("CC0", "Creative Commons Zero"), ("1.0",)),
)

_APACHE = 'Licensed under the Apache License, Version 2.0 (the "License");'
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
)

#: SPDX identifier and lines of the standard file headers that name their license, in their usual wrappings.
HEADERS = (
    *(
        ("Apache-2.0", _APACHE + end)
        for end in (
            "", " you", " you may", " you may not", " you may not use", " you may not use this", " you may not use this file",
            " you may not use this file except in compliance with the License.",
        )
    ),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("Apache-2.0", 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this file,"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *(
        (f"{short}-{version}", _GNU.format(work, name, spelled))
        for short, name, versions in (
            ("GPL", "General Public License", (("2.0", "2"), ("3.0", "3"))),
            ("LGPL", "Lesser General Public License", (("2.1", "2.1"), ("3.0", "3"))),
            ("AGPL", "Affero General Public License", (("3.0", "3"),)),
        )
        for version, spelled in versions
        for work in ("program", "library")
    ),
)

#: SPDX identifier and digests of the canonical forms of long texts: whole, without what follows
#: the terms, and with each paragraph on one line.
LONG_TEXTS = (
    ("Apache-2.0", (
        "f754c6080ccf1e35f0a45dc35669645e45f4f3e4c646089eb0ee4ac9b5d7ffcb",
        "7da87a79a8c9581dafc9aa81d735da95df1bb0793c6c5b7dee1a6f931394ef19",
        "46daa3fe3ec8f9c0f7e48469188cb7f2435bc3faedfeb9e8930db332b0182b1a",
        "81b4e0aa72604d4b2343bc8407ee9103727c1307a3f77f24bbc68b7cce8717cc",
        "f9b00abd9d39096203de131d9c1fe5dde68729085446c6d6e9f383615e17361c",
        "e68c657566883005459566bf79f1ee8a6523f7383e91766e2492dca7341b28db",
    )),
    ("GPL-1.0", (
        "078408124c35f2e62e591b46de8acd28e34802035120bfea631c37d708846738",
        "a89150fccec6280ca0a68667d7c25a70a4b3a5b0d822946d3d83acad3a9238ed",
        "cccb86e653244f3ad436b401de37cf94990cfab11a444a27dc6d6887ec9516d0",
        "906116a0c536dd918b2b772b4cc86a6088aa58f0e3ebbd65b9f438c5c041858c",
        "92570ddbee3bfb5063ddf16888ba014c6472c8798490bed06311bd2b01e2da4f",
        "a6159edf4cebd1636803455ad57878130b6cd08423c0a94a11b643fa5e99e393",
    )),
    ("GPL-2.0", (
        "b80f9f3887ae13d03be401f4cdcc5803b800324a3671d78d8d1cd7988c07cee6",
        "6cb2acf30bff03ec93cb6037089ae02a21783074eab29e0641d057ac6ec19fd2",
        "3ac3f14109e038b04d2d1162e47d1ca2b3d33f73d2dbffd58ca8e1f1e921e287",
        "eda94b88d507df1771b311329daf60c1eb2963804ab70b4bcab8ce54de70f2b2",
        "b1ee2fe1f95ccafa38415615a9a044cb23c9bbfaa1d948039299432e802860c2",
        "bc2f587f7f3b88a6a25018242fc0b4252555676b395da3170c43c45a7a46b98c",
        "162880909c9940f5696c470de94a0588a103c220a0b7733156dcd284d7c0a54b",
        "c823234e13fade23bec365800e9a0703a5d634335a052da1db9a3dc4c62fb399",
        "46138789cbc57e4966b33ddaa022b6024af080dfca6fb19d72fb28e470758e1b",
        "b79d42eb7b2b96d1033eda50c0dc25852d2d9b4745383fbf68d11f0529aee169",
        "e078043b9632d1bc33275a32fc83e94b1f8e1e75405333b1adcf4c45b404e013",
        "7179977334a478e1a3bbe32f177b535917ac6d744e51ad8f6221e3ebd6f9eb48",
    )),
    ("GPL-3.0", (
        "f87696779290b69c3ef9b573a4bcd65bb3dd1eaa46813af27a733853a3b21082",
        "9cf776dec8af192bb770f802b1c4f8ea5be7133e16b1081cfb0d8c8de4c3e866",
        "87eff38af5359361a5e1166fdd2dd884c97936d3cb64551b5e7f897d80fa9bd9",
        "90f0181c1ba3ee00b4c507f7d3665542bcbe869cbc3c18670243aaed10841ddc",
        "46b51e69d4fd7d577ba482bb2d52c3ce68402845c1ed3e8388478abd7350660d",
        "9ebb2dacd4e6ff6801e06a73253dbc4e8205dcd2c177516b4760d6ab00238cd9",
        "4a74ad7ab7f00165469cba266c3284a9dde1f095aa1fcb22e69cd73b585b70c2",
        "23ad2eb0d9c9d881a4d79139031022fa5d14f921f48486b7289f66a59a6c6938",
        "d463d8d34fd1e378d2b8b1922b5af1f3ce4c09788bd687cbc046eb84295c61ef",
        "9d74c68c528a8d66ad859e1a9c21ae0b214a0f8b1577d6a1e4e5195b7379aa60",
    )),
    ("LGPL-2.0", (
        "9ee63a2968d15f208a7012b0f82fd9a2ab517cdd53ed764b273f2a6ba5d5d5f7",
        "5deaab7a51d55ef9e17a5c486ce2c0efc79b23c8933733bbeeee81c13fb562e8",
        "4fe7abf3af62871ca103139780acebff181ba8d73939b4aa03fa88f885ff930a",
        "ac672a15153498d9269e5cf3f3a129a6dca80d8de805ac1d2c2bdb9cff7ca5bd",
        "2d5ef150145190af3a6c30b5a33d84f4e0971a6fba11e3f4d687311e76986f04",
        "590517091cb5727a59cc43ec41ed9e7283c72b4b5c9f307ad2dedde6f67a5142",
    )),
    ("LGPL-2.1", (
        "df720034c69dceb0a8b7cf8c5086bf6abdbd62ec09f4f55bcb862d84e56e974c",
        "3a2a3d7ea6234deaa749582e8e5a2bde9f46c32dcde340d922a761625cb188bb",
        "ba5701b709835059ffdfe63814c4bf048bec7d4ae7a4f327f791039694b24156",
        "d9f2bb20e1f54b2d50f7397ebf17ea619f5b6d65d72e32a748d4777b6b5ec392",
        "207c5428460a20bea5ef54aba697a04f6166bd6abeff5e23eb006d67d0054368",
        "f69298249190f84973478b9ff57be9401bba44cb7bf88327e44e62f0e5159b3e",
    )),
    ("LGPL-3.0", (
        "297070d60ea6411d4a894602e68d90071b22d5d24b039421e865ee2caeaa5077",
        "02b62eb94c5a6f15cf733f20540c635a4bb947a357b288a069aede249aab6c84",
    )),
    ("MPL-1.1", (
        "73be33c909fd4b31fdaf1ce9b5386dd0adc01923e5153824894b800629fa3308",
        "563ab075447ad5addf036950f6ac68c5e77a0c10fe05092cffd432d71af84dee",
    )),
    ("MPL-2.0", (
        "e68a2e8e5b17a0dbf184a936d1deee26b4b4708b213996c3cc70f0cb400544be",
        "688f8dc6f1f5e28586f5be1067cbb201b9d13f326fe7a3078becdbaa17472948",
    )),
    ("CC0-1.0", (
        "5baddf65505f41076437c16f050d7b4e6e04d3871229ed358e61153a478269a5",
    )),
    ("CC-BY-SA-4.0", (
        "06b86b229af74fbdb0358ec690fc07bd85f5da9f991a5ac6ecd338fa433401b2",
        "103d0a347470d5939598e70d5a4cd8821fb8a55574bdc742db10cda8b101387a",
    )),
    ("GFDL-1.2", (
        "d0ae01b54e83e0b2b1b1406f4b9d637640f5de7639d91505b23013095829c478",
        "604512c212f9b2c757dae956fa1999b547bd1f516f0c0a9d6144e2cbb7d0c773",
    )),
    ("GFDL-1.3", (
        "8171762cf9c64f47e1d2ff43bb77c2d551fc2f44380406282fad924d62adb132",
        "bb9ab3fdf9524d1f365971d459975bc322c53adccba43350a02832361161d9a6",
    )),
    ("Artistic-1.0-Perl", (
        "a07f527e344fa2de68da6367209c9acc5cd8b0c31430550d8e259d14b82e5062",
        "0a1d20ceb3d491f3959a75f3d11df1baf697e5269a0ba874d37e36b563ae55ee",
    )),
)

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
"""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE.
"""

#: SPDX identifier and full text, with and without its title line.
FULL_TEXTS = tuple(
    (name, title + body)
    for name, titles, body in (
        ("MIT", ("", "MIT License\n", "The MIT License\n", "The MIT License (MIT)\n"), _MIT + _WARRANTY),
        ("ISC", ("", "ISC License\n", "The ISC License\n"), """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _ISC_WARRANTY),
        ("0BSD", ("", "BSD Zero Clause License\n", "Zero-Clause BSD\n"), """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
""" + _ISC_WARRANTY),
        ("BSD-2-Clause", ("", "BSD 2-Clause License\n", "Simplified BSD License\n"), _BSD_START + _BSD_WARRANTY),
        ("BSD-3-Clause", ("", "BSD 3-Clause License\n", "New BSD License\n"), _BSD_START + _BSD_THIRD + _BSD_WARRANTY),
    )
    for title in titles
)
