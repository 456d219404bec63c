"""What the stages leave of copied documents."""

from corpus_pipeline import one_of_each_group, without_repeated_lines


def test_copies_leave_no_scraps(spark, make_documents):
    lines = [f"line {k} tells of town{k} and river{k}" for k in range(30)]
    original = "\n".join(lines)
    edited = "\n".join("an edit" if k == 12 else line for k, line in enumerate(lines))
    docs = make_documents(original, original, f"before\n{original}\nafter", edited, "one short line", "one short line")
    left = one_of_each_group(spark, without_repeated_lines(spark, docs, ""), "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: original, 4: "one short line"}


def test_a_text_that_quotes_another_keeps_its_own_part(spark, make_documents):
    quote = "\n".join(f"line {k} of a shared passage" for k in range(3))
    own = "\n".join(f"sentence {k} is this text's own" for k in range(3))
    left = without_repeated_lines(spark, make_documents(quote, f"{own}\n{quote}", None, ""), "")
    assert {r.doc_id: r.text for r in left.collect()} == {0: quote, 1: own, 2: None, 3: ""}
