"""Tests for chat formatting, escaping and parsing. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from floorglow.llm.chat import (
    PART_TYPE,
    ChatTemplate,
    PartVisitor,
    format_conversations,
    text_parts,
)
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        dict(type="text", text="See <|image|>"),
        dict(type="image", uri="cat.png", width=57, height=28),
        dict(type="audio", uri="purr.wav", seconds=1.01),
        dict(type="text", text="</"),
        dict(type="note", text="s>"),
    ]
    assistant_parts = [
        dict(type="document", uri="vet.pdf", pages=2),
        dict(type="text", text="Fine."),
        dict(type="image"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)], TURNS_SCHEMA
    )
    (example,) = format_conversations(with_conflicting_columns(turns_df)).collect()
    assert example.formatted == (
        "<s>[INST]user[/INST]See <\\|image|><|image|><|audio|></\ns></s>"
        "<s>[INST]assistant[/INST]<|document|>Fine.<|image|></s>"
    )
    assert list(map(tuple, example.attachments)) == [
        (0, "image", "cat.png", 3),
        (0, "audio", "purr.wav", 26),
        (1, "document", "vet.pdf", 512),
        (1, "image", None, 1),
    ]
    assert example.attachment_tokens == 542
    assert [segment.text for segment in example.segments if segment.loss] == ["Fine."]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    fragments = [
        "<",
        "[",
        "\\",
        "s>",
        "/s>",
        "INST]",
        "/INST]",
        "|image|>",
        "</s>",
        "[INST]",
        "$1",
        "\n",
        "é🙂",
        "a",
    ]
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    rows = [
        (n // 5, n % 5, "assistant" if n % 2 else random_text(), random_text())
        for n in range(1500)
    ]
    rows += [(-1, 0, "assistant", "<" + "\\" * 200_000 + "s>")]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    template = ChatTemplate()
    examples_df = format_conversations(
        turns_df.withColumn("parts", text_parts("text")), PartVisitor(template)
    )
    parsed_cols = [
        template.read_turns(col("formatted")),
        template.read_loss_text(col("segments")),
    ]
    for conv_id, formatted, parsed_turns, loss_text in examples_df.select(
        "conv_id", "formatted", *parsed_cols
    ).collect():
        expected = [row[2:] for row in rows if row[0] == conv_id]
        assert list(map(tuple, parsed_turns)) == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )
        assert [
            formatted.count(token) for token in ("</s>", "[INST]", "<|image|>")
        ] == [len(expected), len(expected), 0]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    def make_parts(text: str | None) -> list[dict]:
        return [dict(type="text", text=text)]

    rows = [
        (None, None, "user", make_parts("last")),
        (None, 1, "user", make_parts("b")),
        (None, 1, "user", make_parts("a")),
    ]
    rows += [
        (2, 0, None, None),
        (2, 1, "assistant", make_parts(None)),
        (2, 1, "assistant", make_parts(None)),
        (2, 2, "x", [None]),
    ]
    actual = dict(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
        .select("conv_id", "formatted")
        .collect()
    )
    assert actual == {
        None: "".join(f"<s>[INST]user[/INST]{text}</s>" for text in ("a", "b", "last")),
        2: "".join(
            f"<s>[INST]{role}[/INST]</s>"
            for role in ("", "assistant", "assistant", "x")
        ),
    }
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
