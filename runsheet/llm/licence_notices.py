"""Standard notices for each licence family, taken from the public licence texts."""

UNKNOWN = "unknown"

NOTICES = {
    "MIT": [
        "MIT License",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "Apache": [
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed to the Apache Software Foundation under one or more contributor agreements.",
        "SPDX-License-Identifier: Apache-2.0",
        "Distributed under the terms of the Apache 2.0 license.",
    ],
    "BSD": [
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification",
    ],
    "GPL": [
        "GNU General Public License",
        "This work is licensed under the GNU General Public License, version 2.",
        "under the terms of the GNU General Public License as published by the Free Software",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Released under the GNU GPL.",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "Released under the GNU LGPL.",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "Released under the GNU AGPL.",
    ],
    "MPL": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "Licensed under CC BY 3.0.",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "Licensed under CC BY-SA 3.0.",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "Licensed under CC BY-ND 3.0.",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Licensed under CC BY-NC 3.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "public-domain": [
        "CC0 1.0 Universal",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
    # Synthetic hard negatives that use licence vocabulary but match none of the families above.
    UNKNOWN: [
        "See the license file for the terms.",
        "Licensed under a separate agreement.",
        "Released under the Eclipse Public License, version 2.0.",
        "This work is licensed under the Open Government License.",
        "SPDX-License-Identifier: Zlib",
        "You need a license to drive on a public road.",
        "The museum is open to the general public, free of charge.",
        "They studied at MIT and now work on free software.",
        "The Apache server was updated to version 2.4.",
        "Version 3.0 was released under great pressure.",
        "All seats are reserved, and all people have rights.",
        "No person may copy the key without permission.",
        "The source code of the library is published as one file.",
        "Any creative use of the commons is subject to the terms of the foundation.",
        "Mozilla, GNU and BSD tools may be distributed in binary form.",
    ],
}
