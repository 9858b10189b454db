"""Tests for license scanning against brute-force matching of every template and block."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, prose
from tests.support import values
from tillwatch.llm import queries
from tillwatch.llm.license_templates import LicenseTemplate
from tillwatch.llm.licenses import scan_licenses


def brute_force_matches(text, templates, threshold, min_stride):
    words = text.split()
    for template in templates:
        template_words, stride = template.text.split(), min_stride
        while stride < len(template_words):
            stride *= 2
        for block_start in range(0, len(words), stride):
            overlap = set(template_words) & set(
                words[block_start : block_start + 2 * stride]
            )
            if len(overlap) >= Fraction(str(threshold)) * len(set(template_words)):
                starts = range(block_start, block_start + stride)
                match_offsets = [
                    i
                    for i in starts
                    if words[i : i + len(template_words)] == template_words
                ]
                yield template.label, block_start, len(overlap) / len(
                    set(template_words)
                ), match_offsets


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_candidate_filters_preserve_all_matching_blocks(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(14)]

    def make_text(num_words):
        return " ".join(rng.choices(vocabulary, range(1, 15), k=num_words))

    templates = [LicenseTemplate(f"t{i}", make_text(1 + i % 6)) for i in range(12)]
    templates += [
        LicenseTemplate(f"long{length}", make_text(length))
        for length in (7, 12, 13, 30)
    ]
    texts = [make_text(rng.randrange(60)) for _ in range(80)]
    texts += [
        f"{make_text(i)} {template.text} {make_text(3)}"
        for i, template in enumerate(templates)
    ]
    scanned_df = scan_licenses(
        make_documents(spark, texts), templates, threshold, stride=6
    )
    actual = values(scanned_df.select("doc_id", F.inline("matches")).drop("base"))
    assert sorted(actual) == sorted(
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in brute_force_matches(text, templates, threshold, 6)
    )


def test_license_findings_match_hand_computed_results(spark, tmp_path):
    texts = [
        "Released UNDER the\nMIT-License; CC BY-NC, cc_by_nc",
        "the MIT license it is under",
        "under the mit licenseé",
        "# Permission is hereby granted, free of charge, to every person obtaining\n"
        "# a copy of this software and associated documentation files",
        prose(1, 100_006) + " Apache License, Version 2.0",
        "under the",
        "mit license",
        None,
    ]
    make_documents(spark, texts).coalesce(1).orderBy("doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    no_match = (0, None, None, "", "", 0)
    assert sorted(values(queries.license_findings(spark, str(tmp_path)))) == [
        (0, 11, 3, 1, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1),
        (1, 6, 0, None, None, "", "mit", 1),
        (2, 4, *no_match),
        (3, 20, 0, None, None, "", "mit", 18 / 19),
        (4, 100_011, 1, 100_006, 100_006, "apache-2", "apache-2", 1),
        (5, 2, *no_match),
        (6, 2, *no_match),
        (7, 0, *no_match),
    ]


def test_long_template_matches_without_widening_short_template_blocks(spark):
    license_text = prose(1, 5000)
    templates = [
        LicenseTemplate("full", license_text),
        LicenseTemplate("short", "cc by nc"),
    ]
    texts = [
        f"{prose(2, 7000)} {license_text}",
        f"cc {prose(3)} by {prose(4)} nc",
        prose(1, 2000),
    ]
    matches_df = scan_licenses(make_documents(spark, texts), templates).select(
        "*", F.inline("matches")
    )
    assert set(values(matches_df, "doc_id", "label")) == {(0, "full")}
    assert values(matches_df, F.explode("places")) == [7000]


@pytest.mark.parametrize("texts", [[], [""], ["word", "..."]])
def test_templates_must_have_words(spark, texts):
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(
            make_documents(spark, []), [LicenseTemplate("odd", text) for text in texts]
        )
