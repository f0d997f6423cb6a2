"""Main text of web pages: a bidirectional LSTM labels every block of a page as article or not.

Each block is read as a vector of its tag path (names, classes and ids of the elements around it), its hashed words and a few
shapes. The network reads the blocks of a page in both directions, so every label depends on the whole page. It learns from blocks of the
given pages: those that stand inside article elements and those that stand in others are laid out anew in many made-up page frames,
so that it can't rely on the one frame that the pages happen to share.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm.common import bounded_sample, read_corpus

PATH_FEATURES, FIRST_WORD_FEATURES, WORD_FEATURES = 96, 16, 32
# Besides those, a block has its length, the share of links, whether it ends a sentence, and its depth.
FEATURES = PATH_FEATURES + FIRST_WORD_FEATURES + WORD_FEATURES + 4
HIDDEN = 20
# Pages whose blocks the training pages are made of, and how many of those there are.
FIT_PAGES, MADE_PAGES = 300, 1_200
BATCH_BLOCKS = 20_000

# The inside of a tag: a quote opens a value only after an equals sign. Nothing in it is read twice, whatever follows.
_INSIDE_TAG = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg(?!{_INSIDE_TAG}(?<=/)>)|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
                    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_INSIDE_TAG})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text between two block borders, the elements around it from the outside in, and the letters that stand in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def read_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, at, page = 0, 0, page or ""

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append(Block(text, tuple(mark for _, mark in stack), linked))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if stack and any(name == "a" for name, _ in stack[-3:]):
                linked += token.start() - at
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            close()
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name not in _VOID and not token[4].endswith("/"):
            if name in ("p", "li") and stack and name in (n for n, _ in stack[-2:]):
                while stack.pop()[0] != name:
                    pass
            names = " ".join(next(filter(None, m), "") for m in _ATTRIBUTE.findall(token[4])) if token[4] else ""
            stack.append((name, f"{name} {names}".lower().strip()))
    parts.append(page[at:])
    close()
    return blocks


def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode(errors="replace")) % size


def _path_vector(path: tuple[str, ...], known: dict) -> np.ndarray:
    found = known.get(path)
    if found is None:
        found = np.zeros(PATH_FEATURES, np.float32)
        for mark in path:
            name, _, rest = mark.partition(" ")
            if name not in _INLINE:
                found[_slot("<" + name, PATH_FEATURES)] = 1
            for word in re.findall(r"[a-z]{2,}", rest):
                found[_slot(word, PATH_FEATURES)] = 1
        if len(known) < 50_000:
            known[path] = found
    return found


def vectors(blocks: list[Block], known: dict) -> np.ndarray:
    """One row for each block."""
    out = np.zeros((len(blocks), FEATURES), np.float32)
    for row, block in zip(out, blocks):
        row[:PATH_FEATURES] = _path_vector(block.path, known)
        words = block.text.split(" ")
        slots = np.array([_slot(word.lower(), FIRST_WORD_FEATURES * WORD_FEATURES) for word in words])
        # All words by their share, and the first ones again, as menus and notices open alike.
        row[PATH_FEATURES:PATH_FEATURES + FIRST_WORD_FEATURES] = 0.1 * np.bincount(slots[:8] % FIRST_WORD_FEATURES, minlength=FIRST_WORD_FEATURES)
        row[PATH_FEATURES + FIRST_WORD_FEATURES:-4] = np.bincount(slots // FIRST_WORD_FEATURES, minlength=WORD_FEATURES) / (len(words) + 8)
        row[-4:] = np.log1p(len(words)) / 4, min(block.linked / len(block.text), 1), block.text[-1] in ".!?", len(block.path) / 10
    return out


class Labeller:
    """A bidirectional LSTM with a logistic output for every step, in numpy. Batches are (steps, pages, features)."""

    def __init__(self, features: int, hidden: int = HIDDEN, seed: int = 3):
        random = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.weights = {}
        for way in "fb":
            self.weights |= {way + "x": random.normal(0, 0.15, (features, 4 * hidden)), way + "h": random.normal(0, scale / 2, (hidden, 4 * hidden)),
                             way + "b": np.repeat([0.0, 1.0, 0.0, 0.0], hidden), way + "o": random.normal(0, scale, hidden)}
        self.weights["o"] = np.zeros(1)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.hidden = hidden

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        w, n = self.weights, self.hidden
        h = c = np.zeros((x.shape[1], n), np.float32)
        inputs, out = x @ w[way + "x"] + w[way + "b"], np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            gates = inputs[t] + h @ w[way + "h"]
            i, f, o = (1 / (1 + np.exp(-gates[:, k * n:(k + 1) * n])) for k in range(3))
            g = np.tanh(gates[:, 3 * n:])
            m = mask[t][:, None]
            new = m * (f * c + i * g)
            if keep is not None:
                keep.append((t, i, f, o, g, c, new, h))
            c = new
            h = m * o * np.tanh(c)
            out[t] = h
        return out

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        w = self.weights
        value = self._read(x, mask, "f", None) @ w["fo"] + self._read(x, mask, "b", None) @ w["bo"] + w["o"]
        return 1 / (1 + np.exp(-value))

    def _gradient(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, n, steps, outs = self.weights, self.hidden, {"f": [], "b": []}, {}
        for way in "fb":
            outs[way] = self._read(x, mask, way, steps[way])
        p = 1 / (1 + np.exp(-(outs["f"] @ w["fo"] + outs["b"] @ w["bo"] + w["o"])))
        error = (p - y) * mask / mask.sum()
        grad = {"o": np.array([error.sum()])}
        for way in "fb":
            grad[way + "o"] = np.einsum("tp,tph->h", error, outs[way])
            dz = np.zeros((*x.shape[:2], 4 * n), np.float32)
            dh_next = dc_next = np.zeros((x.shape[1], n), np.float32)
            recurrent = np.zeros_like(w[way + "h"])
            for t, i, f, o, g, c_old, c, h_old in reversed(steps[way]):
                m, tanh = mask[t][:, None], np.tanh(c)
                dh = (error[t][:, None] * w[way + "o"] + dh_next) * m
                dc = (dh * o * (1 - tanh ** 2) + dc_next) * m
                dz[t] = np.hstack([dc * g * i * (1 - i), dc * c_old * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)])
                recurrent += h_old.T @ dz[t]
                dh_next, dc_next = dz[t] @ w[way + "h"].T, dc * f
            grad |= {way + "x": np.einsum("tpf,tpg->fg", x, dz, optimize=True), way + "h": recurrent, way + "b": dz.sum((0, 1))}
        return grad

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6, batch: int = 32, rate: float = 0.01) -> None:
        """Adam over batches of pages of similar length."""
        random = np.random.default_rng(5)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        order = sorted(range(len(pages)), key=lambda i: len(pages[i][1]))
        groups = [order[i:i + batch] for i in range(0, len(order), batch)]
        for _ in range(rounds):
            for at in random.permutation(len(groups)):
                x, mask, y = pad([pages[i] for i in groups[at]])
                step += 1
                for k, g in self._gradient(x, mask, y).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g ** 2
                    self.weights[k] = (self.weights[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def pad(pages: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages of different lengths as one batch, with a mask of the steps that exist."""
    longest = max(len(y) for _, y in pages)
    x = np.zeros((longest, len(pages), pages[0][0].shape[1]), np.float32)
    mask, labels = np.zeros((longest, len(pages)), np.float32), np.zeros((longest, len(pages)), np.float32)
    for i, (rows, y) in enumerate(pages):
        x[:len(y), i], mask[:len(y), i], labels[:len(y), i] = rows, 1, y
    return x, mask, labels


# Elements that frames of training pages are made of: (markup names, share of a page that has it, blocks, their element).
_BEFORE = [(("header", "div header", "div masthead", "div top-bar"), 0.6, 2, "div"), (("nav", "div menu", "ul navigation", "div navbar"), 0.9, 7, "li"),
           (("div breadcrumb", "nav breadcrumbs"), 0.2, 3, "a"), (("div ad", "div advert", "div banner sponsored", "aside promo"), 0.6, 1, ""),
           (("div cookie notice", "div notice", "div alert consent", "div newsletter popup"), 0.3, 1, "p"), (("aside", "div sidebar", "aside widget"), 0.2, 4, "li"),
           (("form", "form search", "div login form"), 0.2, 2, "label")]
_AFTER = [(("section comments", "div comments", "ol comment-list", "div discussion replies"), 0.4, 4, "p"), (("aside", "div sidebar", "div related", "aside widget recommended"), 0.5, 4, "li"),
          (("div ad", "div advert", "div sponsored"), 0.3, 1, ""), (("form", "form comment-form", "div subscribe form"), 0.2, 2, "label"),
          (("div share social", "div tags"), 0.2, 3, "a"), (("footer", "div footer", "div copyright footer", "footer site-footer"), 0.9, 2, "p")]
_INSIDE = [(("div ad", "aside", "div advert", "div share social", "div related", "figure ad"), 1.0, 1, "p"), (("form", "div newsletter form", "div notice"), 1.0, 1, "p")]
_BODIES = ("article", "main", "div content", "div article-body", "div post entry", "main article", "div main story", "section article")


def made_page(random: np.random.Generator, articles: list[list[str]], others: list[str]) -> tuple[list[Block], np.ndarray]:
    """A page with one article and a random frame around and inside it, and the label of every block."""
    pick = lambda choices: choices[random.integers(len(choices))]
    blocks: list[Block] = []
    labels: list[int] = []
    wrap = ("html", "body") + (("div " + pick(["page", "wrapper", "container", "site"]),) if random.random() < 0.4 else ())

    def add(parts: list, outside: tuple[str, ...]) -> None:
        for marks, share, most, element in parts:
            if random.random() < share:
                path = outside + tuple(pick(marks).split("|"))
                for _ in range(random.integers(1, most + 1)):
                    # Frames hold anything from a word to whole paragraphs, so length alone tells little.
                    words = pick(others if random.random() < 0.6 else pick(articles)).split(" ")
                    text = " ".join(words[:random.integers(1, 5) if element in ("li", "a", "label") else random.integers(3, 60)])
                    linked = len(text) if element in ("li", "a") and random.random() < 0.8 else 0
                    blocks.append(Block(text, path + ((element,) if element else ()), linked))
                    labels.append(0)

    add(_BEFORE, wrap)
    body = wrap + (() if random.random() < 0.7 else ("main",)) + (pick(_BODIES),)
    own = pick(articles)
    for i, text in enumerate(own[:random.integers(1, 30)]):
        if i and random.random() < 0.04:
            add([pick(_INSIDE)], body)
        kind = pick(["h1", "h2", "p"]) if not i else pick(["p"] * 12 + ["li", "h2", "h3", "blockquote", "td", "pre", ""])
        text = " ".join(text.split(" ")[:random.integers(1, 8)]) if random.random() < 0.2 else text
        blocks.append(Block(text, body + ((kind,) if kind else ()) + (("b",) if random.random() < 0.1 else ()), len(text) if random.random() < 0.03 else 0))
        labels.append(1)
    add(_AFTER, wrap if random.random() < 0.8 else body)
    return blocks, np.array(labels, np.float32)


def fit_labeller(pages: DataFrame, limit: int = FIT_PAGES, made: int = MADE_PAGES) -> Labeller:
    """Learn from blocks of at most ``limit`` pages; without any, from empty frames."""
    ids = bounded_sample(pages.filter("page_id IS NOT NULL AND html IS NOT NULL").select("page_id"), "page_id", limit)
    rows = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").toPandas().sort_values(["page_id", "html"])
    articles, others = [], []
    for page in rows["html"]:
        blocks = read_blocks(page)
        inside = [any(re.match(r"(article|main)\b", mark) for mark in b.path) for b in blocks]
        articles.append([b.text for b, i in zip(blocks, inside) if i])
        others += [b.text for b, i in zip(blocks, inside) if not i]
    articles = [a for a in articles if a] or [["Text of an article."]]
    random, known = np.random.default_rng(9), {}
    examples = [made_page(random, articles, others or ["Menu"]) for _ in range(made)]
    labeller = Labeller(FEATURES)
    labeller.fit([(vectors(blocks, known), labels) for blocks, labels in examples])
    return labeller


def label_pages(labeller: Labeller, pages: list[list[Block]], known: dict) -> list[np.ndarray]:
    """Which blocks of each page belong to its article."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = [i for i in sorted(range(len(pages)), key=lambda i: len(pages[i])) if pages[i]]
    while order:
        many = max(1, min(len(order), 256))
        while many > 1 and many * len(pages[order[many - 1]]) > BATCH_BLOCKS:
            many //= 2
        now, order = order[:many], order[many:]
        x, mask, _ = pad([(vectors(pages[i], known), np.zeros(len(pages[i]))) for i in now])
        chances = labeller.chances(x, mask)
        for at, i in enumerate(now):
            out[i] = chances[:len(pages[i]), at] >= 0.5
    return out


def extract_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article's blocks in page order joined by a space, for every page.

    Null and empty html and pages without an article have an empty text. Repeated rows are read alike; other columns are ignored; an
    empty table gives no rows.
    """
    @F.pandas_udf("string")
    def text(found: pd.Series) -> pd.Series:
        blocks = [read_blocks(page) for page in found]
        return pd.Series([" ".join(b.text for b, keep in zip(page, kept) if keep) for page, kept in zip(blocks, label_pages(labeller, blocks, {}))], dtype=object)

    return pages.select("page_id", "url", text("html").alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = read_corpus(spark, base, "pages")
    return extract_text(pages, fit_labeller(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
