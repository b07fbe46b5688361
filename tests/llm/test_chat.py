"""Test prefix-target expansion against a pure Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, size

from hydrospark.llm.chat import ChatTemplate, expand_examples, extract_loss_text
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_examples(rows, keep_unanswered):
    def sort_key(row):
        return str(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, turns in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        formatted = ""
        for _, _, role, text in turns:
            context = f"{formatted}<|im_start|>{role or ''}<|im_sep|>"
            formatted = f"{context}{text or ''}<|im_end|>"
            if role == "assistant":
                mask = "-" * len(context) + "#" * len(text or "")
                yield conv_id, formatted, mask.ljust(len(formatted), "-")
        if keep_unanswered and role != "assistant":
            yield conv_id, formatted, "-" * len(formatted)


def reassemble_examples(examples):
    rows = examples.orderBy("conv_id", "example", "part").collect()
    for (conv_id, _), parts in groupby(rows, lambda row: (row.conv_id, row.example)):
        text = mask = ""
        for part in parts:
            text += part.text
            mask += "-" * part.loss_start + "#" * (part.loss_end - part.loss_start)
            mask = mask.ljust(len(text), "-")
        yield conv_id, text, mask


@pytest.mark.parametrize(
    ("keep_unanswered", "part_size"), [(False, 512), (True, 512), (True, 4)]
)
def test_emits_one_example_per_reply_with_full_history(
    spark, keep_unanswered, part_size
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None]
    choices = (
        [None, *range(12)],
        [None, *range(-2, 9)],
        roles,
        [None, "", "é🌧", "a\nb", "ok"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(80)]
    rows += [(20, turn, roles[turn % 2], f"turn {turn}") for turn in range(91)]
    rows += [(21, turn, "user", "never answered") for turn in range(40)]
    rows += [(22, 0, "assistant", "long " * 20_000), *rows[:5]]
    turns = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    examples = expand_examples(
        turns, keep_unanswered=keep_unanswered, turns_per_part=part_size
    )
    assert_same_rows(
        reassemble_examples(examples), build_reference_examples(rows, keep_unanswered)
    )


def test_part_size_is_bounded_with_null_tied_or_sparse_turn_numbers(spark):
    rows = [(1, None, "user", f"unnumbered {n}") for n in range(50)]
    rows += [(None, 7, "user", f"tied {n}") for n in range(50)]
    rows += [(2, 0, "user", "again")] * 45 + [(2, 1, "assistant", "again")] * 11
    rows += [(3, turn << 40, "assistant", "far apart") for turn in range(8)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    turns = session.createDataFrame(rows, TURNS_SCHEMA)
    examples = expand_examples(turns, keep_unanswered=True, turns_per_part=8)
    assert_same_rows(
        reassemble_examples(examples), build_reference_examples(rows, True)
    )
    sizes = {1: [8] * 6 + [2], None: [8] * 6 + [2], 2: [8] * 7, 3: [8]}
    assert_same_rows(
        examples.filter("whole").select(
            "conv_id", "part", size(ChatTemplate().parse(col("text")))
        ),
        [(conv_id, *part) for conv_id in sizes for part in enumerate(sizes[conv_id])],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "[SAYS]", "</s>", ("$1",))]
)
def test_control_strings_are_escaped_and_round_trip(spark, template):
    rng = random.Random(0)
    controls = [template.start, template.separator, template.end]
    fragments = [
        *controls,
        *template.reserved,
        *(c[1:] for c in controls),
        *"<[\\\\$\n",
        "<\\",
        "[\\",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=6)) for _ in range(400)),
    ]
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    examples = expand_examples(spark.createDataFrame(rows, TURNS_SCHEMA), template)
    parsed = examples.select(
        "conv_id", "text", template.parse(col("text")), extract_loss_text(template)
    )
    actual = parsed.collect()
    assert len(actual) == len(texts)
    for n, formatted, turns, reply in actual:
        assert (
            turns == [(texts[n], texts[n]), ("assistant", texts[n])]
            and reply == texts[n]
        )
        assert [formatted.count(control) for control in controls] == [2, 2, 2]
        assert not any(control in formatted for control in template.reserved)


def test_empty_input_returns_no_rows_and_ambiguous_template_raises(spark):
    assert expand_examples(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(start="<<s>")
