"""Texts of common licences: the notices that files carry, and passages of the licences themselves.

Each label has several passages. One that mostly stands in a text gives it the label.
"""

LICENCE_TEXTS = {
    "mit": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions:""",
        """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "apache": [
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
        express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
        """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
        perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to
        reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and
        distribute the Work and such Derivative Works in Source or Object form.""",
    ],
    "gpl": [
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version.""",
        """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
        GNU General Public License for more details.""",
        """The licenses for most software and other practical works are designed to take away your freedom
        to share and change the works. By contrast, the GNU General Public License is intended to
        guarantee your freedom to share and change all versions of a program--to make sure it remains free
        software for all its users.""",
    ],
    "lgpl": [
        """This library is free software; you can redistribute it and/or modify it under the terms of the
        GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1
        of the License, or (at your option) any later version.""",
        """This version of the GNU Lesser General Public License incorporates the terms and conditions of
        version 3 of the GNU General Public License, supplemented by the additional permissions listed
        below.""",
    ],
    "agpl": [
        """if you modify the Program, your modified version must prominently offer all users interacting
        with it remotely through a computer network (if your version supports such interaction) an
        opportunity to receive the Corresponding Source of your version by providing access to the
        Corresponding Source from a network server at no charge""",
    ],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution.""",
        """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.""",
    ],
    "isc": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
        """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.""",
    ],
    "mpl": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
        """Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license: under
        intellectual property rights (other than patent or trademark) Licensable by such Contributor to
        use, reproduce, make available, modify, display, perform, distribute, and otherwise exploit its
        Contributions""",
    ],
    "epl": [
        """This program and the accompanying materials are made available under the terms of the Eclipse
        Public License 2.0 which is available at""",
    ],
    "zlib": [
        """This software is provided 'as-is', without any express or implied warranty. In no event will the
        authors be held liable for any damages arising from the use of this software.""",
        """The origin of this software must not be misrepresented; you must not claim that you wrote the
        original software. If you use this software in a product, an acknowledgment in the product
        documentation would be appreciated but is not required.""",
    ],
    "bsl": [
        """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of
        the software and accompanying documentation covered by this license (the "Software") to use,
        reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works
        of the Software""",
    ],
    "unlicense": [
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as
        a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    ],
    "cc0": [
        """To the extent possible under law, the person who associated CC0 with this work has waived all
        copyright and related or neighboring rights to this work.""",
    ],
    "cc-by": [
        """This work is licensed under a Creative Commons Attribution 4.0 International License.""",
        """You must give appropriate credit, provide a link to the license, and indicate if changes were
        made. You may do so in any reasonable manner, but not in any way that suggests the licensor endorses
        you or your use.""",
    ],
}
