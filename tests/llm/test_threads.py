"""Tests for reconstructing conversation threads from quotes. Messages and authors are synthetic."""

import random
import textwrap
from itertools import chain

from featuresweep.llm.quotations import parse_message
from featuresweep.llm.threads import assemble_dialogues, link_conversations
from featuresweep.sources.tables import create_literal_dataframe
from tests.llm.corpora import prose, with_conflicting_columns

SCHEMA = "message_id bigint, sent_at bigint, role string, text string, topic string"


def format_email_quote(text: str, width: int = 40) -> str:
    """Format text as an email quote, rewrapping lines that are not already quoted."""
    wrapped = [
        [x] if x[:1] in ">" else textwrap.wrap(x, width) for x in text.split("\n")
    ]
    return "\n".join(
        ["On Monday, Kim wrote:", *(f"> {line}" for part in wrapped for line in part)]
    )


def test_parse_message_handles_quote_levels_attributions_and_normalisation():
    quotes = "Kim wrote:\n\n> Lee wrote:\n>> Is it   DONE?\n> Not\n> yet. Soon."
    body, passages = parse_message(f"{quotes}\nThanks.\n\nI wrote:\nthis")
    assert body == "Thanks.\n\nI wrote:\nthis"
    for level, source in [(2, "is it done"), (1, "Not yet! Soon"), (0, body)]:
        expected = {passage.hash for passage in parse_message(source)[1]}
        assert {
            passage.hash for passage in passages if passage.level == level
        } == expected


def test_reconstructs_reply_trees(spark, as_if_large):
    rng = random.Random(10)
    bodies = []
    emails = []
    parents = []
    paths = []
    for n in range(150):
        parent = (
            n - 1
            if 0 < n < 20
            else rng.choice([None, 0, rng.randrange(n)]) if n else None
        )
        bodies.append(
            f"{prose(rng, 100_000 if n == 149 else 30)} m{n}".replace(".", "")
        )
        quote = (
            ""
            if parent is None
            else format_email_quote(emails[parent], rng.randint(30, 70))
        )
        emails.append("\n\n".join(rng.sample([bodies[n], quote], 2)))
        parents.append(parent)
        paths.append([n] if parent is None else [*paths[parent], n])
    df = create_literal_dataframe(
        spark, [(-n, n, "user", emails[n], None) for n in range(150)], SCHEMA
    )
    linked_df = link_conversations(with_conflicting_columns(df))
    turns = linked_df.sort("sent_at").collect()

    assert [turn.parent_id for turn in turns] == [
        parent and -parent for parent in parents
    ]
    assert [turn.text for turn in turns] == bodies
    for turn, path in zip(turns, paths):
        thread_order = sorted(
            (len(other), other[-1]) for other in paths if other[0] == path[0]
        )
        branch_starts = [n for n in path[1:] if parents.index(parents[n]) != n]
        assert (turn.conversation_id, turn.depth) == (-path[0], len(path) - 1)
        assert turn.position == thread_order.index((len(path), path[-1]))
        assert turn.branch_id == -[path[0], *branch_starts][-1]

    dialogues = assemble_dialogues(linked_df, max_turns=4).collect()
    turn_indices = [
        [-message.message_id for message in row.messages] for row in dialogues
    ]
    assert (
        sorted(chain(*turn_indices)) == list(range(150))
        and max(map(len, turn_indices)) == 4
    )
    for row, indices in zip(dialogues, turn_indices):
        assert [turns[n].parent_id for n in indices] == [
            row.answers_id,
            *(-n for n in indices[:-1]),
        ]
        assert row.text == "".join(turns[n].formatted for n in indices)


def test_links_edge_case_messages(spark):
    rows = [
        (1, None, None, "One thing. Another thing.", "a"),
        (2, 5, "user", "One thing.", "a"),
        (3, 5, "assistant", "> one thing\nAn answer.", "a"),
        (3, 5, "assistant", "> one thing\nAn answer.", "a"),
        (4, 6, "user", "> One thing.\nIn another topic.", None),
        (5, 7, "user", "> From the future.", "a"),
        (6, 8, "user", "From the future.\n> From the future.", "a"),
        (7, 9, "user", None, "a"),
        (8, 9, "user", "", "a"),
        (9, 9, "user", "> > One thing. Another thing.\n> An answer.", "a"),
        (None, 0, "user", "An answer.", "a"),
    ]
    linked_df = link_conversations(
        create_literal_dataframe(spark, rows, SCHEMA), scope_column="topic"
    )
    turns = sorted(linked_df.collect())
    assert [turn.parent_id for turn in turns] == [None, None, 1, *[None] * 5, 3]
    assert [turn.position for turn in turns] == [0, 0, 1, 0, 0, 0, 0, 0, 2]
    assert (
        turns[0].formatted
        == "<|im_start|>unknown\nOne thing. Another thing.<|im_end|>\n"
    )
    assert turns[6].text == turns[7].text == ""


def test_empty_input_returns_no_rows(spark):
    turns_df = link_conversations(create_literal_dataframe(spark, [], SCHEMA))
    assert turns_df.collect() == assemble_dialogues(turns_df).collect() == []
