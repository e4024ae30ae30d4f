"""Licence wordings with markup: {optional: ...} may be left out, {any N} stands for up to N words."""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files {optional: (the "Software")}, to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {optional: (including the next paragraph)} shall be included
in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {any 12} BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {any 1} Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. {any 1} Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {any 60}
THIS SOFTWARE IS PROVIDED BY {any 12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {any 12} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
#: The BSD licence with the clause on the use of names.
BSD_3 = BSD.replace("{any 60}", """{any 1}
Neither the name of {any 12} nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
""")
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
#: Creative Commons licences by the short names of their terms, each with the words that the full name has for them.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

PUBLISHED = "{optional: as published by the Free Software Foundation; either}"


def gnu_forms(name: str, short: str, version: str) -> tuple[str, ...]:
    """Ways to name a version of a GNU licence, such as "... License, version 3", "... License v3.0" and "GPLv3"."""
    zero = "" if "." in version else "{optional: .0}"
    return (
        f"GNU {name} License {PUBLISHED} version {version}", f"GNU {name} License v{version} {zero}",
        f"{short}v{version}", f"{short}-{version}.0" if zero else f"{short}-{version}",
    )


TEMPLATES = {
    "mit-text": (MIT,),
    "bsd-text": (BSD,),
    "bsd-3-clause": (BSD_3, "BSD-3-Clause"),
    "apache-2.0": ("Apache License {optional: , Version} 2.0", "Apache-2.0"),
    "gpl-2.0": gnu_forms("General Public", "GPL", "2"),
    "gpl-3.0": gnu_forms("General Public", "GPL", "3"),
    "lgpl-2.1": gnu_forms("Lesser General Public", "LGPL", "2.1"),
    "lgpl-3.0": gnu_forms("Lesser General Public", "LGPL", "3"),
    "agpl-3.0": gnu_forms("Affero General Public", "AGPL", "3"),
    "mpl-2.0": ("Mozilla Public License {optional: , v.} {optional: Version} 2.0", "MPL-2.0"),
    "isc-text": (ISC,),
    "cc0-1.0": ("CC0 1.0",),
} | {
    f"cc-{terms}-{version}{form}": (f"{lead} {name} {version}",)
    for terms, full in CREATIVE_COMMONS.items() for version in VERSIONS
    for form, lead, name in (("", "CC", terms), ("-name", "Creative Commons", full))
}
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
