"""Repeated passages against a plain search."""

import hashlib
import random

import pytest

from ledgerline.llm import repeats
from tests.llm.helpers import documents


def expected(rows):
    """Windows of 20 words in document order; ``rows`` are (doc_id, text)."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("seed", range(2))
def test_matches_a_plain_search(spark, seed):
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(["a", "b", "é", "文字", f"w{rng.randint(0, 30)}"])
                             for _ in range(n))
    passages = [say(n) for n in (19, 20, 21, 35, 60)]
    texts = [f"{say(rng.randint(0, 30))} {rng.choice(passages)}\n{say(rng.randint(0, 30))}"
             for _ in range(150)]
    texts += [None, "", " ", "x " * 200, texts[3], texts[3], say(3000) + " " + passages[4]]
    got = repeats.repeat_report(documents(spark, texts)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(list(enumerate(texts)))
    assert len(got) == len(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(5, text), (5, text), (None, text), (None, text + " end"), (9, "short")]
    got = sorted((r.doc_id or 99, r.text) for r in repeats.remove_repeats(documents(spark, rows)).collect())
    assert got == [(5, ""), (5, text), (9, "short"), (99, ""), (99, "end")]
    assert repeats.repeat_report(documents(spark, [])).count() == 0
