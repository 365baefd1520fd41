from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from riskloom.llm.chat import (
    DEFAULT_TEMPLATE,
    EXAMPLE_BYTES,
    ChatTemplate,
    audit_examples,
    expand_replies,
)
from riskloom.llm.queries import read_table
from tests.llm.texts import records
from tests.support import assert_same_rows, configured, physical_plan, table, tuples

# All conversations in this file are synthetic test data.
CHAT_ROWS = [
    (1, 3, "user", "More?"),
    (1, 0, "system", "Be kind"),
    (1, 2, "assistant", "Héllo \U0001f600"),
    (1, 1, "user", "Hi"),
    (1, 4, "assistant", "No"),
    (1, 5, "user", "Bye"),
]


def turns(spark, rows):
    df = table(spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    return df.withColumns(
        dict.fromkeys(["turns", "target", "formatted", "n_turns"], lit("x"))
    )


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest


def test_each_reply_yields_example_with_loss_only_on_that_reply(spark):
    template = ChatTemplate(opening="{", separator=":", closing="}", reserved=())
    examples = records(
        expand_replies(turns(spark, CHAT_ROWS), template).orderBy("example_no")
    )
    first = "{system:Be kind}{user:Hi}{assistant:Héllo \U0001f600}"
    assert [row["formatted"] for row in examples] == [
        first,
        first + "{user:More?}{assistant:No}",
    ]
    loss_spans = [
        row["formatted"][row["loss_start"] :][: row["loss_length"]] for row in examples
    ]
    assert loss_spans == ["Héllo \U0001f600", "No"]
    assert [(row["n_turns"], row["is_last"]) for row in examples] == [
        (3, False),
        (5, True),
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    template, rng = DEFAULT_TEMPLATE, random.Random(6)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        template.escape,
    ]
    fragments += [*template.reserved, *"ABC<|>\n\\$é", "<|im_", "end|>", "assistant"]

    def make_random_text():
        return rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))])

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, *range(6)]),
            role,
            make_random_text(),
        )
        for role in rng.choices(
            ["user", "assistant", "assistant", None, *fragments], k=400
        )
    ]
    rows += [
        *CHAT_ROWS,
        *CHAT_ROWS,
        (50, 0, "user", "no reply"),
        (51, 0, "assistant", "long " * 300_000),
    ]
    examples = expand_replies(turns(spark, rows), keep_unanswered=True)
    assert_same_rows(
        [row[:5] for row in tuples(audit_examples(examples))], expected_digests(rows)
    )
    for row in records(examples):
        assert row["formatted"].count(template.closing) == row["n_turns"]
        assert not any(token in row["formatted"] for token in template.reserved)


def test_sample_conversations_use_one_shuffle_and_no_python_udfs(spark, small_data):
    conversations = read_table(spark, small_data, "conversations")
    audited = audit_examples(expand_replies(conversations, keep_unanswered=True))
    plan = physical_plan(audited)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert_same_rows(
        [row[:5] for row in tuples(audited)], expected_digests(tuples(conversations))
    )


@pytest.mark.parametrize("long_id", [9, None])
def test_long_conversation_is_split_across_partitions_with_same_result(spark, long_id):
    rows = [
        (long_id, n // 3, ("user", "assistant")[n % 2], f"</s> {n % 7}")
        for n in range(301)
    ]
    input_df = turns(spark, [*rows, *CHAT_ROWS])
    expected = tuples(expand_replies(input_df, keep_unanswered=True))
    with configured(spark, {EXAMPLE_BYTES.key: 10_000}):
        examples = expand_replies(input_df, keep_unanswered=True)
    actual = tuples(examples.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 4
    assert_same_rows(
        [row[:5] for row in tuples(audit_examples(examples))],
        expected_digests([*rows, *CHAT_ROWS]),
    )
    assert "Python" not in physical_plan(examples) and "Arrow" not in physical_plan(
        examples
    )


def test_empty_input_yields_no_examples(spark):
    assert tuples(audit_examples(expand_replies(turns(spark, [])))) == []


@pytest.mark.parametrize(
    "markers",
    [
        {"closing": "##"},
        {"closing": "<s>"},
        {"escape": "<"},
        {"reserved": ("|><",)},
        {"opening": ""},
    ],
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
