"""Texts and records that go across a line or file border."""

from __future__ import annotations

import gzip

from msgflow.llm import licences, warc


def test_a_notice_broken_over_two_lines_is_found(spark):
    lines = ["This work is dedicated to the public domain under CC0 1.0.", "This work is dedicated to the public\n  domain under CC0 1.0."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r["licences"] for r in found.collect()] == [["CC0-1.0"]] * 2


def test_a_record_cut_off_at_the_end_of_its_file_takes_nothing_from_the_next(spark, tmp_path):
    def record(name, payload):
        head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(payload)}\r\n\r\n"
        return head.encode() + payload + b"\r\n\r\n"

    cut = record("a", b"one") + record("cut", b"x" * 500)[:-300]
    for name, data in (("1.warc.gz", cut), ("2.warc.gz", record("b", b"two\nlines") + record("c", b"three"))):
        (tmp_path / name).write_bytes(gzip.compress(data))
    settings = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}  # both files in one task
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        records = warc.read_records(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() == 1
        assert {(r["record_id"], bytes(r["payload"])) for r in records.collect()} == {
            ("<a>", b"one"), ("<b>", b"two\nlines"), ("<c>", b"three")
        }
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_statements_and_tags_that_projects_use(spark):
    texts = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE.md) file for details": ["MIT"],
        "The code is old.\nlicensed under the terms of the MIT license": ["MIT"],
        "licensed under the terms of the MIT license": ["MIT"],
        "This library is distributed under the terms of the Apache License 2.0.": ["Apache-2.0"],
        "// SPDX-License-Identifier: Apache-2.0\npackage main": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-3.0-or-later\n# Copyright someone": ["GPL-3.0-or-later"],
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["BSD-3-Clause"],
        "Released under the MIT License of 1999.": [],
        "SPDX-License-Identifier:": [],
    }
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["licences"] for r in found.collect()] == list(texts.values())
