"""All chat turns here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import get_executed_plan
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.chat_template import (
    extract_masked_texts,
    parse_turns,
    apply_chat_template,
)
from tillhouse.llm.chats import format_reply_trees, format_transcripts
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.operators.sequences import MIN_BLOCK_ROWS

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_conversations(spark, conversations):
    df = spark.createDataFrame(
        [(turns,) for turns in conversations],
        "turns array<struct<role:string,text:string>>",
    )
    return df.select(F.inline(F.array(apply_chat_template(F.col("turns")))))


def collect_texts_by_branch(formatted_df):
    rows = formatted_df.select(
        "conv_id", "branch", parse_turns(F.col("text"))["text"]
    ).collect()
    return {(conv_id, branch): texts for conv_id, branch, texts in rows}


def test_template_delimits_turns_and_escapes_markers(spark):
    turns = [
        ("system", "a<b"),
        ("user", "</s>[INST]"),
        ("assistant", r"😀<\s>"),
        ("tool", "42"),
    ]
    text, loss_mask = render_conversations(spark, [turns]).first()
    assert (
        text
        == r"<s>[SYS]a<b[/SYS][INST]<\/s>[\INST][/INST][ANSWER]😀<\\s></s>[ROLE]tool[TEXT]42[/TEXT]"
    )
    assert [text[start:end] for start, end in loss_mask] == [r"😀<\\s>"]


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(8)
    fragments = [
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "INST]",
        "</s>",
        "[TEXT]",
        "[/TEXT]",
        "[ANSWER]",
        "\n",
        "😀",
        "﻿",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "system"]
    conversations = [
        [(rng.choice([*roles, random_text()]), random_text()) for _ in range(n % 7)]
        for n in range(600)
    ]
    conversations.append(
        [("assistant", "<" + "\\" * 200_000 + "s>" + "long " * 100_000)]
    )
    text = F.col("text")
    parsed_rows = (
        render_conversations(spark, conversations)
        .select(parse_turns(text), extract_masked_texts(text, F.col("loss_mask")))
        .collect()
    )
    for turns, (parsed_turns, masked_texts) in zip(
        conversations, parsed_rows, strict=True
    ):
        assert parsed_turns == turns and masked_texts == [
            content for role, content in turns if role == "assistant"
        ]


@pytest.mark.parametrize("branches", [2, None])
@pytest.mark.parametrize("tree_rows", [15, 10_000], ids=["large trees", "small trees"])
def test_selected_branches_match_naive_tree_traversal(
    with_other_cases, branches, tree_rows
):
    def check(spark, branches, tree_rows):
        spark.conf.set(MIN_BLOCK_ROWS, tree_rows)
        rng, rows, expected = random.Random(9), [], {}
        for conv_id, size in enumerate((1, 2, 3, 9, 20, 40)):
            parents = [None] + [
                rng.randrange(max(0, node - 3), node) for node in range(1, size)
            ]
            scores = [rng.choice([None, 0.0, 1.0, 2.0]) for _ in parents]
            rows += [
                (conv_id, node, parents[node], scores[node], "user", str(node))
                for node in range(size)
            ]
            candidates = []
            for leaf in set(range(size)) - set(parents):
                path = [leaf]
                while parents[path[0]] is not None:
                    path.insert(0, parents[path[0]])
                path_scores = [
                    scores[node] for node in path if scores[node] is not None
                ]
                candidates.append(
                    (
                        not path_scores,
                        -sum(path_scores) / max(1, len(path_scores)),
                        -len(path),
                        leaf,
                        list(map(str, path)),
                    )
                )
            expected |= {
                (conv_id, rank): entry[-1]
                for rank, entry in enumerate(sorted(candidates)[:branches], 1)
            }
        messages_df = with_conflicting_columns(
            spark.createDataFrame(rows, MESSAGES_SCHEMA)
        )
        assert (
            collect_texts_by_branch(format_reply_trees(messages_df, branches))
            == expected
        )

    with_other_cases(check)


@pytest.mark.parametrize("tree_rows", ["1", "100"], ids=["large trees", "small trees"])
def test_orphans_become_roots_and_cycles_are_dropped(spark, configure, tree_rows):
    configure({MIN_BLOCK_ROWS: tree_rows})
    edges = [
        (1, 1, 99),
        (1, 2, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (None, 1, None),
    ]
    rows = [(*edge, None, "user", str(edge[1])) for edge in [*edges, (None, None, 1)]]
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), None
    )
    assert collect_texts_by_branch(formatted_df) == {
        (1, 1): ["1", "2", "2"],
        (None, 1): ["1", "None"],
    }


def test_every_transcript_row_becomes_a_turn(spark):
    rows = [
        (1, 7, "assistant", None),
        (1, 2, "user", "q"),
        (1, 2, "user", "q"),
        (1, None, None, "first"),
    ]
    rows += [(None, 0, "user", "b"), (None, 0, "system", "a")]
    formatted_df = format_transcripts(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    )
    assert dict(
        formatted_df.select("conv_id", parse_turns(F.col("text"))).collect()
    ) == {
        1: [("", "first"), ("user", "q"), ("user", "q"), ("assistant", "")],
        None: [("system", "a"), ("user", "b")],
    }
    assert format_transcripts(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []


def test_formats_sample_conversations_with_one_shuffle_and_no_python_udfs(spark, shop):
    turns_df = read_corpus_table(spark, shop, "conversations")
    expected = {}
    for row in sorted(turns_df.collect()):
        expected.setdefault((row.conv_id, 1), []).append(row.text)
    formatted_df = format_transcripts(turns_df)
    assert collect_texts_by_branch(formatted_df) == expected
    plan = get_executed_plan(formatted_df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
