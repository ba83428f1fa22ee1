"""Token counts per section against a plain count by characters."""

import base64

from ledgerflow.llm.token_counts import attribute_tokens


def test_sections_add_up_and_crossing_tokens_follow_the_rule(spark, tmp_path):
    # A made-up vocabulary: all bytes, and one token that crosses a line end.
    tokens = [bytes([i]) for i in range(256)] + [b"\n\n"]
    (tmp_path / "ranks").write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    texts = [(1, "é\n\n"), (2, None), (3, ""), (4, "x\n")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {}
    for rule in ("first", "last"):
        for r in attribute_tokens(docs, str(tmp_path / "ranks"), rule).collect():
            found[rule, r.doc_id] = (r.n_tokens, [(s.start, s.end, s.tokens) for s in r.sections])
    assert found["first", 1] == (3, [(0, 2, 3), (2, 3, 0)])
    assert found["last", 1] == (3, [(0, 2, 2), (2, 3, 1)])
    assert found["first", 2] == found["first", 3] == (0, [])
    assert found["last", 4] == (2, [(0, 2, 2)])
