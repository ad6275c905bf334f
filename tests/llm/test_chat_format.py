import json

from hypothesis import given
from hypothesis import strategies as st

from wardwise.llm import chat_format as cf

pieces = st.lists(st.sampled_from([*cf.CONTROL, "<\\|end|>", "[\\INST]", "\\", "\n", "a", "é", "<", "|end|>", '"']), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a\nb"]) | pieces, pieces), max_size=5))
def test_turns_survive_and_the_mask_holds_what_assistants_say(turns):
    text, loss = cf.write_turns(turns)
    assert cf.read_turns(text) == turns
    assert [cf.unguard(text[a:b]) for a, b in loss] == [said for role, said in turns if role == "assistant"]
    assert text.count(cf.TURN) == text.count(cf.END) == len(turns)


def test_layouts_lead_to_the_same_turns(spark):
    same = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"value": "q", "from": "human"}, {"value": "a", "from": "gpt"}]},
        {"response": "a", "prompt": "q"},
        {"instruction": "q", "input": None, "output": "a"},
    ]
    records = [json.dumps(r) for r in same] + [None, "{broken", "{}", '{"messages": []}', '{"messages": [{"role": null, "content": null}]}', "[1]"]
    found = cf.format_chats(spark.createDataFrame(list(enumerate(records)), "id long, record string"))
    rows = {r.id: r for r in cf.read_back(found).collect()}
    assert len({rows[k].turns_sha256 for k in range(4)}) == 1 and rows[0].n_turns == 2 and rows[0].loss_chars == 1
    assert [r.id for r in found.where("layout is null").orderBy("id").collect()] == [4, 5, 6, 9]
    assert rows[7].n_turns == 0 and rows[8].n_turns == 1
