"""Text templates for common license notices, keyed by SPDX identifier."""

from __future__ import annotations

# Identifier for text that reserves all rights and grants no license.
PROPRIETARY = "LicenseRef-Proprietary"

# Common names for each license.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal Public Domain Dedication",
        "CC0 1.0",
    ),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
}
NOTICES = (
    "This work is licensed under the {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
)

# Standard license headers and the grant clauses of the full license texts.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. {} This software is provided by the copyright holders and "
    'contributors "as is" and any express or implied warranties, including, but not limited to, the implied '
    "warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
    "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, "
    "data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, "
    "strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this "
    "software, even if advised of the possibility of such damage."
)
LICENSE_TEXTS = {
    "AGPL-3.0": GNU_HEADER.format("GNU Affero General Public License", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License.",
    "BSD-2-Clause": BSD_TERMS.format(""),
    "BSD-3-Clause": BSD_TERMS.format(
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission."
    ),
    "GPL-2.0": GNU_HEADER.format("GNU General Public License", "2"),
    "GPL-3.0": GNU_HEADER.format("GNU General Public License", "3"),
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1": GNU_HEADER.format("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("GNU Lesser General Public License", "3"),
    PROPRIETARY: "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# (SPDX identifier, template text) pairs.
TEMPLATES = (
    *(
        (name, notice.format(title))
        for name, titles in LICENSE_NAMES.items()
        for title in titles
        for notice in NOTICES
    ),
    *((name, f"SPDX-License-Identifier: {name}") for name in LICENSE_NAMES),
    *LICENSE_TEXTS.items(),
)
