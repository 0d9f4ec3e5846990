"""Texts that usually state a licence, with the licence's identifier.

Versions and variants of a licence each have their own text: a notice without
one would be taken for its nearest relative.
"""

from __future__ import annotations

from collections.abc import Iterator

COMMON = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "you can redistribute it and/or modify it under the terms of the GNU General Public "
                         "License as published by the Free Software Foundation, either version 3 of the License, "
                         "or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
)
OTHERS = (
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "Available under the MIT License."),
    ("MIT", "Licensed under the terms of the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Released under the ISC License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Released under the BSD License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
                  "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any "
                  "means."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("NCSA", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal with the Software without restriction"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CDDL-1.0", "The contents of this file are subject to the terms of the Common Development and Distribution "
                 "License"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("Artistic-2.0", "Licensed under the Artistic License 2.0."),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    ("GFDL-1.2-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of "
                          "the GNU Free Documentation License, Version 1.2 or any later version"),
    ("GFDL-1.3-or-later", "Permission is granted to copy, distribute and/or modify this document under the terms of "
                          "the GNU Free Documentation License, Version 1.3 or any later version"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
)
GNU = (
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_VERSIONS = (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))


def gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in GNU:
        for version in versions:
            license_id = f"{short}-{version if '.' in version else version + '.0'}"
            grant = f"you can redistribute it and/or modify it under the terms of the {name}"
            yield f"{license_id}-or-later", (f"{grant} as published by the Free Software Foundation, either version "
                                             f"{version} of the License, or (at your option) any later version.")
            yield license_id, f"{grant} as published by the Free Software Foundation, version {version} of the License."
            yield license_id, f"{grant} version {version} as published by the Free Software Foundation."
            yield license_id, f"This work is licensed under the {name}, version {version}."
            yield license_id, f"licensed under the {name}, version {version}"
            yield license_id, f"licensed under the {name} v{version}"
            yield f"{license_id}-or-later", f"licensed under the {name}, version {version} or later"


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, name in CREATIVE_COMMONS:
        for version, scope in CREATIVE_COMMONS_VERSIONS:
            license_id = f"CC-{short}-{version}"
            yield license_id, f"This work is licensed under a Creative Commons {name} {version} {scope} License."
            yield license_id, f"Licensed under CC {short} {version}."


# The number of a notice is its place here, so new ones go to the end.
NOTICES = tuple(dict.fromkeys((*COMMON, *OTHERS, *gnu_notices(), *creative_commons_notices())))
