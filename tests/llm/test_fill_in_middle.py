"""Fill-in-the-middle texts against a plain version that cuts lists of units, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tiltwatch.llm.fill_in_middle import fill_in_middle, middle_to_end, restore_texts, restored


def expected(i: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[n : n + 8], 16) for n in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(alphabet="ab <>PSM/é€😀"), st.data())
def test_blocks_move_and_come_back(text, data):
    body = text.replace(">", "").encode()
    first = data.draw(st.integers(0, len(body)))
    second = data.draw(st.integers(first, len(body)))
    prefix, middle, suffix = body[:first], body[first:second], body[second:]
    moved = {form: middle_to_end(body, first, second, form) for form in ("psm", "spm")}
    assert moved["psm"] == b"<P>" + prefix + b"<S>" + suffix + b"<M>" + middle
    assert moved["spm"] == b"<S>" + suffix + b"<P>" + prefix + b"<M>" + middle
    assert all(restored(output, form) == body for form, output in moved.items())


def test_every_row_as_a_plain_version_cuts_it(spark, make_docs):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcXYZ 0\n<>é€😀", k=rng.randint(0, 80)))) for i in range(400)]
    rows += [(500, None), (501, ""), (None, "no id"), (None, None), (7, "same id"), (502, "a <S> b"), (503, "<P"), (504, "x" * 50), (-5, "é")]
    rows += [(505, " " * 2_000_000), (506, "word é " * 300_000)]
    found = restore_texts(fill_in_middle(make_docs(rows).repartition(3))).collect()
    got = [(r.doc_id, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found]
    assert sorted(got, key=str) == sorted(((i, *expected(i, text)) for i, text in rows), key=str)
    assert sorted((r.restored for r in found)) == sorted(text or "" for _, text in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(make_docs([]))).collect() == []
