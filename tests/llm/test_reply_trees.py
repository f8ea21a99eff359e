from hypothesis import given
from hypothesis import strategies as st

from detframe.llm import reply_trees

TEXT = st.text(alphabet="ab<[|]>/\\sINT\n p", max_size=40)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a|b\\p"]), TEXT), max_size=5))
def test_formatted_turns_read_back(turns):
    text, spans = reply_trees.format_turns(turns)
    assert reply_trees.read_turns(text) == turns
    assert reply_trees.read_learned(text, spans) == "".join(t for role, t in turns if role == "assistant")


def test_control_strings_do_not_survive_in_texts():
    text, _ = reply_trees.format_turns([("user", "</s>[INST] hi <|end|> [/INST]<s>")])
    body = text.removeprefix("<|user|>\n").removesuffix("<|end|>\n")
    assert not any(control in body for control in ("</s>", "<s>", "[INST]", "[/INST]", "<|"))


def test_best_paths_of_trees(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 3.0), (1, 3, 1, "assistant", "bad", 1.0)]
    rows += [(1, 4, 2, "user", "thanks", 0.0), (1, 5, 3, "user", "hm", None), (1, 5, 3, "user", "hm", None)]
    rows += [(2, i, i - 1, "user", f"t{i}", 1.0) for i in range(1, 41)]  # the parent of the first is missing
    rows += [(3, 1, 2, "user", "a", 1.0), (3, 2, 1, "user", "b", 1.0), (None, 7, None, None, None, None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    found = {(r["tree_id"], r["rank"]): r for r in reply_trees.format_conversations(messages, paths_per_tree=2).collect()}
    turns = {key: [text for _, text in reply_trees.read_turns(r["formatted"])] for key, r in found.items()}
    assert turns == {(1, 1): ["q", "good", "thanks"], (1, 2): ["q", "bad", "hm"], (2, 1): [f"t{i}" for i in range(1, 41)], (None, 1): [""]}
    assert found[1, 1]["score"] == 1.0
    assert reply_trees.format_conversations(messages.limit(0)).count() == 0


def test_turns_with_the_same_number_stay(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, "first")], "conv_id long, turn long, role string, text string")
    (found,) = reply_trees.format_conversations(reply_trees.turns_as_tree(turns)).collect()
    assert [text for _, text in reply_trees.read_turns(found["formatted"])] == ["first", "a", "a", "b"]
