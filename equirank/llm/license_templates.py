"""Notices of public licences, as they usually stand in texts."""

# Names are SPDX identifiers, but for BSD (any number of clauses) and reserved rights.
_NOTICES = {
    "All rights reserved": ["All rights reserved."],
    "MIT": [
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    **{f"{short}-{version}": [
        f"This work is licensed under the GNU {name} Public License, version {number}.",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {number} of the "
        "License, or (at your option) any later version.",
    ] for short, name, version, number, work in (
        ("GPL", "General", "2.0", "2", "program"),
        ("GPL", "General", "3.0", "3", "program"),
        ("AGPL", "Affero General", "3.0", "3", "program"),
        ("LGPL", "Library General", "2.0", "2", "library"),
        ("LGPL", "Lesser General", "2.1", "2.1", "library"),
        ("LGPL", "Lesser General", "3.0", "3", "library"),
    )},
    "BSD": [
        "BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "MPL-2.0": [
        "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": [
        "Eclipse Public License 2.0",
        "Eclipse Public License v2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "Unlicense": [
        "The Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "BSL-1.0": ["Boost Software License 1.0", "Distributed under the Boost Software License, Version 1.0."],
    "Zlib": [
        "zlib License",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1."],
    "Artistic-2.0": ["Artistic License 2.0"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    **{f"CC-{short}-{version}": [
        f"CC {short} {version}",
        f"CC-{short}-{version}",
        f"Licensed under CC {short} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
    ] for version, scope in (("3.0", "Unported"), ("4.0", "International")) for short, name in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )},
}

LICENSE_NOTICES = {
    name: notices + [f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later", "+") if " " not in name]
    for name, notices in _NOTICES.items()
}
