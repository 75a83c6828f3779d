"""The corpus pipeline from documents to packed sequences."""

import glob
import os
from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerloom.session import shared_dir
from ledgerloom.sources.tables import load


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    kept_before = set(glob.glob(shared_dir(spark).removeprefix("file:") + "/ledgerloom/corpus-*/*"))
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in load(spark, folder, "documents").collect()}
    found = {r.doc_id for r in rows}
    lettered = {k for k, text in texts.items() if any(c.isalpha() for c in text or "")}
    assert found <= lettered and len(found) > len(lettered) / 2
    # Of documents with one text, a single one stays, and the mix may repeat it.
    same = defaultdict(set)
    for k in found:
        same[texts[k]].add(k)
    assert all(len(ids) == 1 for text, ids in same.items() if "\n" not in text)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    # Only the last stage's result is left.
    left = set(glob.glob(shared_dir(spark).removeprefix("file:") + "/ledgerloom/corpus-*/*")) - kept_before
    assert [os.path.basename(path) for path in left] == [str(len(corpus_pipeline.STAGES) - 1)]
