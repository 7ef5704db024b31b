"""Notices of common licences are found in running text, each under its own label."""

from __future__ import annotations

import pytest

from encore.llm.licenses import TEMPLATES, scan_text

NOTICES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Photo under Creative Commons Attribution 3.0 Unported": "cc-by",
    "Text is available under CC BY 3.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial 2.0": "cc-by-nc",
    "licensed under CC BY-ND 4.0": "cc-by-nd",
    "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to Tables.": "cc0",
    "BSD 3-Clause License\n\nCopyright (c) 2020, Jo Doe": "bsd",
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "boost",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}


@pytest.mark.parametrize("notice, label", NOTICES.items())
def test_notice_in_running_text(notice, label):
    assert scan_text(notice)[5] == label
    assert scan_text(f"Some words before it. {notice} And some after it.")[5] == label


def test_every_template_finds_itself():
    for label, notice, _ in TEMPLATES:
        assert label in scan_text(f"before {notice} after")[5].split(",")


@pytest.mark.parametrize("text", [
    "", "The creative commons of the village got their attribution in version 4",
    "Boost your software with version 1.0", "He waived all rights to the public domain of his authors",
    "In clause 3 of the contract the driver's license is mentioned", "Send it by cc by 4 pm"])
def test_other_texts_have_no_label(text):
    assert scan_text(text)[5] == ""
