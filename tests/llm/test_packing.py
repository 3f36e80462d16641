import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhub.llm.packing import PackingPlan, pack_documents


def fewest(items, capacity):
    """Smallest number of sequences, by trying every assignment."""
    best = [len(items)]
    items = sorted(items, reverse=True)

    def go(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            go(k + 1, [*rest, room - items[k]])
        go(k + 1, [*rooms, capacity - items[k]])

    go(0, [])
    return best[0]


def filled(plan, counts):
    """Contents of each sequence, read back through the plan."""
    out = defaultdict(list)
    for w, n in counts.items():
        seq, offset = plan.locate(np.full(n, w), np.arange(n))
        for s, o in zip(seq.tolist(), offset.tolist()):
            out[s].append((o, w))
    return out


def test_fixed_sets_leave_the_optimum_reachable():
    rng = random.Random(5)
    fixed = 0
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        items = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]

        class Reduced(PackingPlan):
            def _best_fit(self):
                self.remainder = np.repeat(np.arange(capacity + 1), self.left).tolist()

        plan = Reduced(Counter(items), capacity)
        fixed += plan.n_fixed
        assert plan.n_fixed + fewest(plan.remainder, capacity) == fewest(items, capacity)
    assert fixed > 300


def test_plans_are_gapless_and_within_capacity():
    rng = random.Random(6)
    for _ in range(200):
        capacity = rng.choice([8, 50, 200])
        counts = {w: rng.randint(1, 40) for w in rng.sample(range(1, capacity + 1), rng.randint(1, 8))}
        plan = PackingPlan(counts, capacity)
        sequences = filled(plan, counts)
        assert len(sequences) == plan.n_sequences
        for pieces in sequences.values():
            at = 0
            for offset, w in sorted(pieces):
                assert offset == at
                at += w
            assert at <= capacity


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as f:
        return f.read()


def test_packed_documents_hold_the_tokenizers_ids(documents, ranks, tokenizer_dir):
    texts = [
        None, "", " ", "a", "Hello  world \n\n x", "<|endoftext|> as text", "a <|endoftext|><|endoftext|>b<|endoftext", "\x1c!\x1c!   a b\x85c",
        "word " * 3000, "x" * 500, "same", "same", "Ünïcode — naïve 漢字 🙂  \t tab", "a\r\n 　 b",
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    rows = pack_documents(documents(texts), ranks, capacity=64, special_tokens={"<|endoftext|>": 50256}).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_doc = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        by_doc[r.doc_id] += part
    assert by_doc == ids
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64


def test_no_documents_give_no_pieces(documents, ranks):
    assert pack_documents(documents([]), ranks).collect() == []
