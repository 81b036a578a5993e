from tests.support.session import get_physical_plan
from tillstar.llm.preferences import ChatTemplate, format_preferences, collect_turns

# All conversations in this module are synthetic.
RULES = ("system", "Be brief.")
ASK = ("user", "Name a pet 🐕")
AGAIN = ("user", "Another?")
CAT = ("assistant", "A cat.")
DOG = ("assistant", "A dög.")
FISH = ("assistant", "A fish.")
TURNS_TYPE = "array<struct<role: string, text: string>>"


def table(spark, *pairs):
    rows = [
        (pair_id, chosen, rejected, "extra", "extra")
        for pair_id, (chosen, rejected) in enumerate(pairs)
    ]
    return spark.createDataFrame(
        rows,
        f"pair int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt string, turn string",
    )


def formatted(spark, *pairs):
    return format_preferences(table(spark, *pairs)).orderBy("pair").collect()


def render_turns(*turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_span_texts(row, side: str) -> list[str]:
    return [row[f"{side}_completion"][start:end] for start, end in row[f"{side}_mask"]]


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_assistant_turns(spark):
    (row,) = formatted(
        spark, ([RULES, ASK, DOG, AGAIN, FISH], [RULES, ASK, CAT, AGAIN, FISH])
    )
    assert (row.prompt, row.n_prompt_turns, row.is_tie, row.turn) == (
        render_turns(RULES, ASK),
        2,
        False,
        "extra",
    )
    assert (row.chosen_completion, row.rejected_completion) == (
        render_turns(DOG, AGAIN, FISH),
        render_turns(CAT, AGAIN, FISH),
    )
    assert get_loss_span_texts(row, "chosen") == [
        "A dög.<|im_end|>",
        "A fish.<|im_end|>",
    ]
    assert get_loss_span_texts(row, "rejected") == [
        "A cat.<|im_end|>",
        "A fish.<|im_end|>",
    ]


def test_handles_ties_prefixes_and_missing_conversations(spark):
    tie = ([ASK, CAT], [ASK, CAT])
    pairs = [
        tie,
        tie,
        ([ASK], [ASK, CAT]),
        ([ASK], [AGAIN]),
        (None, [CAT]),
        (None, []),
        ([], None),
    ]
    actual = [
        (r.n_prompt_turns, r.is_tie, r.chosen_completion, r.rejected_completion)
        for r in formatted(spark, *pairs)
    ]
    assert actual == [
        (2, True, "", ""),
        (2, True, "", ""),
        (1, False, "", render_turns(CAT)),
        (0, False, render_turns(ASK), render_turns(AGAIN)),
        (0, False, "", render_turns(CAT)),
        (0, True, "", ""),
        (0, True, "", ""),
    ]


def test_nulls_within_turns_use_defaults(spark):
    (row,) = formatted(
        spark, ([("user", None), None, ("assistant", None)], [("user", ""), (None, "")])
    )
    assert row.prompt == render_turns(("user", ""), ("unknown", ""))
    assert (get_loss_span_texts(row, "chosen"), row.rejected_mask) == (
        ["<|im_end|>"],
        [],
    )


def test_injected_markup_does_not_shift_loss_spans_in_long_conversation(spark):
    injected_turn = ("user", render_turns(CAT) + "😀")
    long_answer = ("assistant", "word " * 50_000)
    (row,) = formatted(spark, ([injected_turn, DOG] * 500 + [long_answer], [CAT]))
    assert get_loss_span_texts(row, "chosen") == [
        f"{text}<|im_end|>" for _, text in [DOG] * 500 + [long_answer]
    ]


def test_supports_custom_chat_template(spark):
    template = ChatTemplate(
        opening="### ",
        after_role=": ",
        closing="</s>",
        separator="\n\n",
        trained_role="user",
    )
    row = format_preferences(
        table(spark, ([RULES, CAT, AGAIN], [RULES])), template
    ).first()
    assert (row.prompt, get_loss_span_texts(row, "chosen")) == (
        "### system: Be brief.</s>\n\n",
        ["Another?</s>"],
    )


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 1, *CAT),
        (1, 0, *ASK),
        (1, 1, *CAT),
        (1, 1, *DOG),
        (1, None, *RULES),
        (None, 0, *ASK),
    ]
    (row,) = collect_turns(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ).collect()
    assert [(turn.role, turn.text) for turn in row.turns] == [RULES, ASK, CAT, DOG]


def test_formatting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    result_df = format_preferences(table(spark))
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("EvalPython", "InArrow", "Exchange")
    )
    assert result_df.collect() == []
