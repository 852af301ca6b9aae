"""The whole run from documents to sequences, on texts made up for the test."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from sluice.session import work_folder


def test_pipeline_keeps_clean_texts_once(spark):
    rng = random.Random(5)
    good, bad = (["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(300)]
                 for letters in ("aeioulnrst", "xzqkjwvypb"))

    def text(words, n=90):
        return " ".join(rng.choice(words) for _ in range(n))

    clean = {i: text(good) for i in range(400) if i % 4}
    junk = {i: text(bad) for i in range(400) if i % 4 == 0}
    passage = " ".join(clean[1].split()[20:60])
    before, after = text(good, 50), text(good, 50)
    planted = {
        1000: clean[2],                      # a copy
        1001: f"{before} {passage} {after}",  # a passage of an earlier text
        1002: text(good, 8),                 # too short
        1003: text(good, 10) + " same words over and over again" * 20,
        1004: None, 1005: "", 1006: " \n ",
    }
    texts = clean | junk | planted
    root = work_folder(spark, "test_pipeline")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in clean)) for i in clean | junk], "doc_id bigint, quality int").write.parquet(
        f"{root}/labels.parquet")

    pieces = corpus_pipeline.run(spark, root).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {}
    for i in {p.doc_id for p in pieces}:
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        numbers = [int.from_bytes(ids[k:k + 4], "little") for k in range(0, len(ids), 4)]
        assert numbers[-1] == 1  # ends the document
        got[i] = plain.decode(numbers[:-1], skip_special_tokens=False).split()
    assert got == {i: t.split() for i, t in clean.items()} | {1001: f"{before} {after}".split()}
