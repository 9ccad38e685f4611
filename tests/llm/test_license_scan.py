"""All files and copyright holders here are made up for the tests."""

import math

import pyarrow as pa
import pytest

from pitlens.llm.license_scan import TemplateIndex, scan_licenses
from pitlens.llm.license_templates import LICENSES, License
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import values

MIT = "Released under the MIT License."
APACHE = "Apache License\n  Version 2.0, January 2004\n"

LESSER_GPL_HEADER = """/*
 * Copyright (C) 2020 Example Ltd. All rights reserved.
 *
 * This library is free software; you can redistribute it and/or modify it
 * under the terms of the GNU Lesser General Public License as published by
 * the Free Software Foundation; either version 2.1 of the License, or (at
 * your option) any later version.
 */
int main(void) { return 0; }"""

BSD_CLAUSES = """2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of Example Ltd nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""


def identify_licenses(texts: list) -> list:
    return (
        TemplateIndex()
        .identify(pa.array(texts, pa.string()))
        .field("license")
        .to_pylist()
    )


def test_identifies_every_template_and_spdx_tag():
    cases = {text: lic.name for lic in LICENSES for text in lic.templates}
    cases |= {
        f"// SPDX-License-Identifier: {lic.name}\ncode()": lic.name for lic in LICENSES
    }
    assert identify_licenses(list(cases)) == list(cases.values())


def test_detects_notices_regardless_of_formatting_and_position():
    cases = dict.fromkeys(EDGE_CASE_TEXTS) | {
        LESSER_GPL_HEADER: "LGPL-2.1",
        BSD_CLAUSES: "BSD-3-Clause",
        BSD_CLAUSES.partition("3.")[0]: "BSD-2-Clause",
        APACHE: "Apache-2.0",
        f"{generate_text(200_000, 'long')}\nLicensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "(c) 2020 Example Ltd. All rights reserved.": "LicenseRef-Proprietary",
        "Komm mit. Mit.": None,
        "The pilot was released under the condition that they hand in their license.": None,
    }
    assert identify_licenses(list(cases)) == list(cases.values())


def test_similarity_matches_tf_idf_cosine():
    licenses = [
        License("A", "permissive", ("freely usable",)),
        License("B", "x", ("freely sold",)),
    ]
    [actual] = (
        TemplateIndex(licenses).identify(pa.array(["Freely usable today"])).to_pylist()
    )
    common_idf_sq = math.log(1 + 2 / 2) ** 2
    rare_idf_sq = math.log(1 + 2 / 1) ** 2
    expected = math.sqrt(
        (common_idf_sq + 2 * rare_idf_sq) / (common_idf_sq + 4 * rare_idf_sq)
    )
    assert actual == {
        "license": "A",
        "category": "permissive",
        "similarity": pytest.approx(expected),
    }


def test_files_inherit_from_nearest_ancestor_license_file(docs_of, as_if_large):
    cases = [
        ("r/LICENSE.txt", MIT, "MIT", "license_file", "r/LICENSE.txt"),
        ("r/COPYING", "see elsewhere", "NOASSERTION", "license_file", "r/COPYING"),
        ("r/a.c", "", "MIT", "inherited", "r/LICENSE.txt"),
        ("/r//x/./y/license.py", None, "MIT", "inherited", "r/LICENSE.txt"),
        ("r/own/b.c", LESSER_GPL_HEADER, "LGPL-2.1", "header", "r/own/b.c"),
        ("r/own/c.c", "", "MIT", "inherited", "r/LICENSE.txt"),
        ("r/lib/Licence", APACHE, "Apache-2.0", "license_file", "r/lib/Licence"),
        ("r/lib/deep/er/d.c", "", "Apache-2.0", "inherited", "r/lib/Licence"),
        ("r/library/e.c", "", "MIT", "inherited", "r/LICENSE.txt"),
        ("r/odd/LICENSE", None, "NOASSERTION", "license_file", "r/odd/LICENSE"),
        ("r/odd/f.c", "", "NOASSERTION", "inherited", "r/odd/LICENSE"),
        ("dual/LICENSE-MIT", MIT, "MIT", "license_file", "dual/LICENSE-MIT"),
        ("dual/LICENSE-ISC", "ISC License", "ISC", "license_file", "dual/LICENSE-ISC"),
        ("dual/g.c", "", "ISC", "inherited", "dual/LICENSE-ISC"),
        ("other/h.c", "", None, None, None),
        ("", "", None, None, None),
        (None, MIT, "MIT", "header", None),
        (None, None, None, None, None),
    ]
    paths = [row[0] for row in cases]
    texts = [row[1] for row in cases]
    files_df = docs_of(texts, path=paths, license=paths, folder=texts)
    actual = values(
        scan_licenses(files_df.union(files_df)),
        "doc_id",
        "license",
        "origin",
        "declared_in",
    )
    assert actual[::2] == actual[1::2] == [(n, *row[2:]) for n, row in enumerate(cases)]


def test_root_license_applies_to_all_paths(docs_of):
    files_df = docs_of([MIT, "", "", ""], path=["LICENSE", "a", "b/c", None])
    assert values(scan_licenses(files_df), "license") == ["MIT", "MIT", "MIT", None]
    assert scan_licenses(docs_of([], path=[])).isEmpty()
