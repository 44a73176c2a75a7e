"""Training phrases and reference templates for the licence classifier."""

# Licence names, SPDX identifiers and standard notices, keyed by licence family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
    ),
    "BSD": (
        "under the BSD 3-Clause License",
        "under the BSD 2-Clause License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 3.0 Unported License",
        "SPDX-License-Identifier: CC-BY-4.0",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "under the Creative Commons Attribution-ShareAlike License",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ),
    "GPL": (
        "under the GNU General Public License, version 3",
        "under the GNU General Public License, version 2",
        "under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation",
    ),
    "AGPL": (
        "under the GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as"
        " published by the Free Software Foundation",
    ),
    "LGPL": (
        "under the GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
        " published by the Free Software Foundation",
    ),
    "MIT": (
        "under the MIT License",
        "under the terms of the MIT License",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    "MPL": (
        "under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "released into the public domain",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ),
}

# Phrases that can precede or follow a notice of any family.
NOTICE_PREFIXES = (
    "This work is licensed",
    "This program is free software:",
    "Released",
    "Licensed",
    "Distributed",
    "The text is available",
    "Copyright (c) 2020 the authors.",
)
NOTICE_SUFFIXES = (
    "See the LICENSE file for details.",
    "you may not use this file except in compliance with the License.",
    "either version 3 of the License, or (at your option) any later version.",
    "unless otherwise noted.",
)

# Text that resembles a notice but matches no supported family: other licences, and unrelated uses of the same words.
HARD_NEGATIVES = (
    "under the Eclipse Public License, version 2.0",
    "under the European Union Public Licence",
    "under the Boost Software License, Version 1.0",
    "under the terms of the Artistic License 2.0",
    "under the GNU Free Documentation License, version 1.3",
    "under the SIL Open Font License",
    "SPDX-License-Identifier: Zlib",
    "SPDX-License-Identifier: EPL-2.0",
    "The bar is licensed under the laws of the state",
    "You need a license to fish in the public lake",
    "The general public is welcome",
    "She studied at MIT and teaches at the MIT Media Lab",
    "The Apache live in the Southwest",
    "Version 2.0 was released under the old name, and version 3 or 4.0 is to follow",
    "All rights come with duties, and all seats are reserved",
    "The creative commons of the village were fenced in",
    "These facts have long been in the public eye and in the domain of history",
    "Permission is granted to park here free of charge",
    "Sent by the office with a cc to the board",
)
