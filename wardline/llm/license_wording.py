"""Reference licence names and notices. Notices use the wording recommended by each licence's publisher."""

from __future__ import annotations

# Known names and aliases for each licence family.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "BSD": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("Creative Commons Attribution", "CC BY"),
    "CC-BY-NC": (
        *(
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        ),
        *(
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
        ),
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "MIT": (
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": ("Mozilla Public License", "MPL-2.0"),
    "proprietary": ("proprietary license",),
    "public-domain": ("CC0", "Public Domain Dedication", "Unlicense"),
}

NOTICES = {
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}

# Templates for licence statements, and version suffixes that may follow a licence name.
SENTENCE_TEMPLATES = (
    *(
        "{}",
        "Licensed under {}.",
        "Licensed under the {}.",
        "Released under the {}.",
        "SPDX-License-Identifier: {}",
    ),
    *(
        "This work is licensed under the {}.",
        "This file is distributed under the terms of the {}.",
    ),
    *(
        "Text is available under a {}; additional terms may apply.",
        "Use of this source code is governed by the {}.",
    ),
)
VERSIONS = (
    "",
    "",
    ", Version 2.0",
    ", version 3",
    " 4.0",
    " 4.0 International License",
    " v1.0",
    " or later",
)

# Negative examples that must be classified as unknown: other licence families, and unrelated uses of licence terms.
OTHER_NAMES = (
    *(
        "Eclipse Public License",
        "Artistic License",
        "Boost Software License",
        "ISC License",
        "zlib License",
    ),
    *(
        "Open Government Licence",
        "GNU Free Documentation License",
        "Open Database License",
        "same license",
    ),
)
HARD_NEGATIVES = (
    *(
        "She studied at MIT and has a driving license.",
        "Wir fahren mit dem Zug.",
        "The Apache server was restarted.",
    ),
    *(
        "The general public is invited.",
        "All seats are reserved.",
        "They fought for the rights of all.",
    ),
    *(
        "The House of Commons had a creative idea.",
        "A gnu is an antelope.",
        "Reply by mail and cc the office.",
    ),
    *(
        "The domain is open to the public.",
        "He installed BSD and Mozilla.",
        "Permission was granted free of charge.",
    ),
    *(
        "The format is proprietary.",
        "Attribution of the painting is disputed.",
        "Her dedication is well known.",
    ),
)
