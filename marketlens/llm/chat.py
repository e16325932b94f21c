"""Chat formatting: render conversations for training, with a loss mask over the assistant's tokens.

A whole conversation is rendered to one string and encoded once, with character offsets. The
tokens of assistant texts are then found by binary search of the token offsets in the sorted
spans of the turns. The marks of the template are tokens of their own, so no token reaches
over the edge of a text.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.groups import sorted_groups

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates; texts can't bring any of them into a rendered conversation.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: WORD JOINER: invisible in text, and breaks up a control string.
BREAK = "⁠"
_CONTROL = re.compile(f"{BREAK}|(?=" + "|".join(map(re.escape, CONTROLS)) + ").")


def escape(text: str) -> str:
    """Break up control strings after their first character; ``unescape`` restores the text exactly."""
    return _CONTROL.sub(lambda m: m[0] + BREAK, text)


def unescape(text: str) -> str:
    return re.sub(f"{BREAK}(.?)", lambda m: m[1], text, flags=re.S)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the span of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a rendered conversation."""
    return [tuple(unescape(x) for x in turn[len(TURN):].split(TEXT)) for turn in rendered.split(END)[:-1]]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens (rows of start and end) lie in one of the sorted, disjoint ``spans``."""
    if not len(spans) or not len(offsets):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[at, 1]) & (offsets[:, 1] > offsets[:, 0])


def load_tokenizer(path: str):
    """The byte-level tokenizer in ``path``, with the template's marks as special tokens and untrimmed offsets."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def loss_text(rendered: str, offsets: np.ndarray, mask: np.ndarray) -> str:
    """The unescaped characters that the masked-in tokens cover, each once."""
    out, end = [], 0
    for a, b in offsets[mask].tolist():  # the bytes of one character can be several tokens
        if b > end:
            out.append(rendered[max(a, end):b])
            end = b
    return unescape("".join(out))


def format_conversations(rows: DataFrame, tokenizer: str | None = None, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text",
                         learn: str = "assistant") -> DataFrame:
    """Per conversation: ``conversation``, ``rendered``, ``tokens``, ``starts``, ``ends`` and ``loss``.

    ``starts`` and ``ends`` are the tokens' offsets in ``rendered``, in characters; ``loss`` is
    true for the tokens of texts whose role is ``learn``. Turns are ordered by ``turn``, equal
    ones by role and text; repeated rows are turns of their own. Null texts and roles are
    empty strings, and rows with a null id form one conversation. ``tokenizer`` is a tokenizers
    file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names. A conversation is
    one training example: it has to fit in a task, however many there are.
    """
    kind = rows.schema[conversation].dataType.simpleString()
    schema = (f"conversation {kind}, rendered string, tokens array<int>, starts array<int>, ends array<int>, "
              "loss array<boolean>")
    parts = rows.select(rows[conversation].alias("conversation"), F.xxhash64(rows[conversation]).alias("k1"),
                        F.hash(rows[conversation]).alias("k2"), rows[turn].alias("turn"),
                        F.coalesce(rows[role], F.lit("")).alias("role"), F.coalesce(rows[text], F.lit("")).alias("text"))

    def run(batches):
        encoder = load_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for group in sorted_groups(batches, ["k1", "k2"]):
            roles = group.column("role").to_pylist()
            rendered, spans = render(list(zip(roles, group.column("text").to_pylist())))
            encoded = encoder.encode(rendered, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
            wanted = np.array([s for s, r in zip(spans, roles) if r == learn], np.int64).reshape(-1, 2)
            arrays = (encoded.ids, offsets[:, 0], offsets[:, 1])
            yield pa.RecordBatch.from_arrays(
                [group.column("conversation").slice(0, 1), pa.array([rendered]),
                 *[pa.array([x], pa.list_(pa.int32())) for x in arrays],
                 pa.array([loss_mask(offsets, wanted)], pa.list_(pa.bool_()))],
                names=["conversation", "rendered", "tokens", "starts", "ends", "loss"])

    return (parts.repartition("conversation").sortWithinPartitions("k1", "k2", "turn", "role", "text")
            .mapInArrow(run, schema))


def read_back(formatted: DataFrame) -> DataFrame:
    """Check values of formatted conversations, taken from their strings, tokens and masks alone.

    Per conversation: ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed of each
    turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask), and
    ``formatted_chars``.
    """
    kind = formatted.schema["conversation"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                own, rendered, _, starts, ends, loss = (c[at] for c in batch.columns)
                rendered = rendered.as_py()
                turns = parse(rendered)
                offsets = np.stack([starts.values.to_numpy(), ends.values.to_numpy()], 1)
                learnt = loss_text(rendered, offsets, loss.values.to_numpy(zero_copy_only=False))
                digest = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), learnt)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.as_py()], own.type), pa.array([len(turns)]), pa.array([digest[0]]), pa.array([len(learnt)]),
                     pa.array([digest[1]]), pa.array([len(rendered)])],
                    names=["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    columns = ["conversation", "rendered", "tokens", "starts", "ends", "loss"]
    return formatted.select(*columns).mapInArrow(
        run, f"conversation {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
