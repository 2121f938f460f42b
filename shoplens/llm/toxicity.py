"""Toxicity of text, by a weighted grammar over its clauses.

Each clause is read word by word by finite-state transducers. A first one turns words into symbols: a
speaker, an intent, harm, a target, an insult and so on. The next ones read these symbols. A threat is a
path such as speaker, intent, harm, target, in that order and near each other, whose words may each be
harmless. An insult counts in full on a path with a target, and little by itself. What they find passes
through two more that weigh it down after a negation or in reported speech. A text's score joins its
worst clause and the sum over all clauses.

The words of the insult transducer and how the sums become a score are learned from labelled texts,
a bounded number of them, so the lexicon has a fixed largest size.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 20_000  # labelled texts to learn from, at most
LEXICON = 2_000
STEMS = (5, 7)  # lengths of the word beginnings that are learned beside whole words

# the words behind each symbol but insults, which are learned
SYMBOLS = {
    "target": "you your yours u du dich dir ihr euch dein deine deinen tu te toi vous ton ta tes votre usted tú ti vosotros",
    "negation": "not no never isn't aren't wasn't don't won't nicht kein keine nie pas jamais aucun nunca ningún",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó",
    "speaker": "i we they he she ich wir sie er je j nous ils il elle yo nosotros ellos él ella",
    "intent": "will shall gonna going werde werden wird vais allons va vont",
    "own intent": "voy vamos van",  # the verb names the speaker, too
    "harm": """kill hurt harm beat stab shoot strangle destroy punch smash murder burn break cut tuer frapper blesser détruire
        brûler matar golpear herir destruir quemar romper""",
    "late harm": "töten umbringen schlagen verletzen erschießen verbrennen verprügeln",  # German puts it last
    "harm to target": "matarte golpearte herirte destruirte quemarte",
    "cause": "make making lasse lassen faire hacer",
    "suffering": "pay suffer regret bleed cry büßen bezahlen leiden payer souffrir regretter pagar sufrir lamentar",
    "suffering target": "hacerte",
}
# paths of the transducers: symbols in order, each with how many other words may stand before it
_MEANT = [[("speaker", 0), ("intent", 1)], [("own intent", 0)]]
_DONE = [
    [("harm", 5), ("target", 1)],  # "will find you and break your legs"
    [("target", 1), ("late harm", 3)],  # "werde dich morgen umbringen"
    [("target", 0), ("harm", 0)],  # "vais te tuer"
    [("harm to target", 2)],  # "voy a matarte"
    [("cause", 5), ("target", 0), ("suffering", 1)],  # "will make you pay"
    [("suffering target", 2), ("suffering", 1)],  # "voy a hacerte pagar"
]
THREATS = [meant + done for meant in _MEANT for done in _DONE]
AIMED = [[("target", 0), ("insult", 4)], [("insult", 0), ("target", 1)]]  # "you are such a fool", "fool like you"
THREAT = 4.0  # as much as a clear insult
TARGETED, UNTARGETED, NEGATED, REPORTED = 1.5, 0.2, 0.4, 0.5
NEGATION_SPAN = 4  # words after a negation that it reaches

_SYMBOLS_OF: dict[str, frozenset[str]] = {}
for _name, _words in SYMBOLS.items():
    for _word in _words.split():
        _SYMBOLS_OF[_word] = _SYMBOLS_OF.get(_word, frozenset()) | {_name}
HARMFUL = frozenset(w for w, names in _SYMBOLS_OF.items() if names & {"harm", "late harm", "harm to target", "suffering"})
_SHORT = re.compile(r"\b(i|we|they|he|she|you)'(ll|m|re)\b")
_FULL = {"ll": "will", "m": "am", "re": "are"}

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def _forms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Weights of the words and stems (ending in ``*``) that tell toxic texts from others."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update({f for w in set(_WORD.findall(text.lower())) for f in _forms(w)})
    n_bad, n_good = max(int(toxic.sum()), 1), max(int((1 - toxic).sum()), 1)
    weights = {w: np.log((n + 0.2) / (n_bad + 1)) - np.log((good[w] + 0.2) / (n_good + 1)) for w, n in bad.items() if n >= 5}
    strong = sorted(((v, w) for w, v in weights.items() if v >= 1.5), reverse=True)[:LEXICON]
    return {w: float(v) for v, w in strong}


def matches(paths: list[list[tuple[str, int]]], symbols: list[frozenset[str]]) -> list[tuple[int, int]]:
    """First and last word of every match of a path. Matches of the same last word count once."""
    found, active = {}, set()
    for i, read in enumerate(symbols):
        after = set()
        for path, step, waited, first in active | {(p, 0, 0, i) for p in range(len(paths))}:
            symbol, gap = paths[path][step]
            if symbol in read:
                if step + 1 == len(paths[path]):
                    found[i] = max(first, found.get(i, first))
                else:
                    after.add((path, step + 1, 0, first))
            if step and waited < gap:
                after.add((path, step, waited + 1, first))
        active = after
    return [(first, last) for last, first in found.items()]


def clause_weight(words: list[str], lexicon: dict[str, float]) -> float:
    """What the transducers make of one clause."""
    insults = [max((lexicon.get(f, 0.0) for f in _forms(w)), default=0.0) for w in words]
    symbols = [_SYMBOLS_OF.get(w, frozenset()) | ({"insult"} if v else set()) for w, v in zip(words, insults)]
    aimed = {i for match in matches(AIMED, symbols) for i in match} if any(insults) else ()
    weights = [v * (TARGETED if i in aimed else UNTARGETED) for i, v in enumerate(insults)]
    if not HARMFUL.isdisjoint(words):
        for _, last in matches(THREATS, symbols):
            weights[last] += THREAT * TARGETED
    total, since_negation = 0.0, NEGATION_SPAN
    for weight, read in zip(weights, symbols):
        total += weight * (NEGATED if since_negation < NEGATION_SPAN else 1.0)
        since_negation = 0 if "negation" in read else since_negation + 1
    return total * (REPORTED if any("report" in read for read in symbols) else 1.0)


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The sum over clauses, the worst clause, and both relative to the length of the text."""
    low = _SHORT.sub(lambda m: f"{m[1]} {_FULL[m[2]]}", text.lower().replace("\u2019", "'"))
    words = _WORD.findall(low)
    hits = [w for w in set(words) if w in HARMFUL or any(f in lexicon for f in _forms(w))]
    if not hits:
        return [0.0, 0.0, 0.0, float(np.log1p(len(words)))]
    any_hit = set(hits)
    clauses = [clause_weight(c, lexicon) for c in (_WORD.findall(part) for part in _CLAUSE.split(low)) if any_hit.intersection(c)]
    total = sum(clauses)
    return [float(np.log1p(total)), max(clauses), total / (len(words) ** 0.5), float(np.log1p(len(words)))]


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 60, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(b))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ b)
    return b


def held_out(key: str):
    """True for the fifth of the keys that no model may learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", fit_rows: int = FIT_ROWS
) -> DataFrame:
    """Per document: ``key``, ``held_out``, ``score`` (0 to 1) and ``predicted``, 1 from a score of 0.5.

    At most ``fit_rows`` labelled texts, drawn by a hash of their key, train the model; those held out never do.
    A null or empty text is scored as one without words. Repeated rows are scored alike. Null labels
    are not used. Without any labels of both kinds, every score is 0. An empty table stays empty.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out(key)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    chosen = usable.dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(fit_rows)
    sample = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.coalesce(F.col(text), F.lit("")).alias("text"), "_label")

    rows = sample.limit(fit_rows).toPandas().sort_values(["text", "_label"])  # the order of the table must not matter
    toxic = rows["_label"].to_numpy(dtype=float)
    lexicon, b = {}, None
    if 0 < toxic.sum() < len(toxic):
        texts = rows["text"].tolist()
        # the lexicon comes from one half and the regression from the other, which it has not seen
        half = np.array([zlib.crc32(t.encode()) % 2 == 0 for t in texts])
        parts = [learn_lexicon([t for t, h in zip(texts, side) if h], toxic[side]) for side in (half, ~half)]
        x = np.array([features(t, parts[1] if h else parts[0]) for t, h in zip(texts, half)])
        b = fit_logistic(x, toxic)
        lexicon = learn_lexicon(texts, toxic)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if b is None:
                yield pd.Series(0.0, index=batch.index)
            else:
                x = np.array([features(t or "", lexicon) for t in batch]).reshape(-1, len(b) - 1)
                yield pd.Series(1 / (1 + np.exp(-np.clip(b[0] + x @ b[1:], -30, 30))))

    scored = docs.select(F.col(key), held_out(key).alias("held_out"), F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
