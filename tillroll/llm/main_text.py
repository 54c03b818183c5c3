"""Finding a web page's main text with a tree-structured graphical model.

Every block element and every run of text of a page is a node that is content or not.
Features of a node speak for or against content, and parents and children tend to
agree. Sum-product messages, passed up the tree and down again, give each node's exact
marginal probability. The weights are fitted on labelled pages by gradient ascent.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.staging import bound_batches

#: Elements within a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What a new element of a sort ends if it is still open.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

#: Up to the end of a tag. Quotes begin a value only after an equals sign, as in browsers.
_ATTRIBUTES = r"""(?:[^>=]++|=(?:\s*+(?:"[^"]*"|'[^']*'))?+)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|title|template|noscript|svg|iframe|textarea|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*)({_ATTRIBUTES})>?"
    r"|<[!?/][^>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_MARK = re.compile(r"data-main=\"([01])\"")


@dataclass
class Node:
    """A block element, or a run of text (then ``tag`` is empty)."""

    parent: int
    tag: str
    features: list[str]
    text: str = ""
    main: int = 0
    #: characters of the text that are in links
    linked: int = 0


@dataclass
class _Run:
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def parse(page: str | None) -> list[Node]:
    """The nodes of a page, parents before children, text in page order.

    Tags may be missing, unclosed or cut off. Scripts, styles, comments and the page's
    title are left out. An attribute ``data-main`` labels what is below it.
    """
    nodes = [Node(-1, "html", ["tag html"])]
    if not page:
        return nodes
    open_, run, in_link, done = [0], _Run(), False, 0

    def end_run() -> None:
        nonlocal run
        text = " ".join("".join(run.parts).split())
        if text:
            parent = nodes[open_[-1]]
            words = text.count(" ") + 1
            share = 4 * min(1.0, run.linked / len(text))
            features = [
                "text",
                f"words {min(7, words.bit_length())}",
                f"linked {round(share)}",
                f"end {text[-1] if text[-1] in '.!?:;…' else ''}",
                f"in {parent.tag}",
            ]
            if "©" in text:
                features.append("copyright")
            nodes.append(Node(open_[-1], "", features, text, parent.main, min(run.linked, len(text))))
        run = _Run()

    def add_text(raw: str) -> None:
        text = html.unescape(raw) if "&" in raw else raw
        run.parts.append(text)
        run.linked += len(text) * in_link

    for m in _MARKUP.finditer(page):
        if m.start() > done:
            add_text(page[done : m.start()])
        done = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            run.parts.append(" ")
        elif tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
        elif tag in ("html", "head", "body"):
            # every page has these, so they tell nothing; the first node stands for them
            end_run()
            if mark := _MARK.search(m[4] or ""):
                nodes[0].main = int(mark[1])
        elif tag:
            end_run()
            in_link = False
            if m[2]:
                at = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag), 0)
                del open_[at or len(open_) :]
                continue
            # custom elements, whose names have a hyphen, may be part of a paragraph
            while len(open_) > 1 and nodes[open_[-1]].tag in ENDS.get(tag, () if "-" in tag else ("p",)):
                open_.pop()
            names = {w for n in _NAMES.findall(m[4]) for w in _WORD.findall("".join(n).lower())} if m[4] else ()
            mark = _MARK.search(m[4]) if "data-main" in m[4] else None
            nodes.append(Node(open_[-1], tag, [f"tag {tag}", *(f"named {w}" for w in sorted(names))], "", int(mark[1]) if mark else nodes[open_[-1]].main))
            if tag not in VOID:
                open_.append(len(nodes) - 1)
    if done < len(page):
        add_text(page[done:])
    end_run()
    _add_shares(nodes)
    return nodes


def _add_shares(nodes: list[Node]) -> None:
    """Adds to each element how much of the page's unlinked text it holds, and how much of its own is linked."""
    total, plain = [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        if node.text:
            total[i] = len(node.text)
            plain[i] = total[i] - node.linked
        total[node.parent] += total[i]
        plain[node.parent] += plain[i]
    most = max(plain[0], 1)
    for i, node in enumerate(nodes):
        if not node.text and total[i]:
            linked = total[i] - plain[i]
            share = f"share {4 * plain[i] // most}"
            named = any(f.startswith("named") for f in node.features)
            inside = f"linked inside {-(-4 * linked // total[i])}"
            node.features += [share, f"{node.tag} {'named' if named else 'plain'} {share}", inside, f"{node.tag} {inside}"]


@dataclass
class ContentModel:
    """Feature weights, and how well a parent's and a child's label go together.

    ``agreement`` has log potentials by (whether the child is text, parent's label, child's label).
    """

    weights: dict[str, float]
    agreement: dict[tuple[bool, int, int], float]

    def messages(self, nodes: list[Node]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each node: its subtree's, its message up, and with the whole tree's."""
        e = {pair: math.exp(v) for pair, v in self.agreement.items()}
        weight = self.weights.get
        below = [sum([weight(f, 0.0) for f in n.features]) for n in nodes]
        up, whole = [0.0] * len(nodes), [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            odds, t = math.exp(max(-50.0, min(50.0, below[i]))), not nodes[i].tag
            up[i] = math.log((e[t, 1, 1] * odds + e[t, 1, 0]) / (e[t, 0, 1] * odds + e[t, 0, 0]))
            below[nodes[i].parent] += up[i]
        whole[0] = below[0]
        for i in range(1, len(nodes)):
            rest, t = math.exp(max(-50.0, min(50.0, whole[nodes[i].parent] - up[i]))), not nodes[i].tag
            whole[i] = below[i] + math.log((e[t, 1, 1] * rest + e[t, 0, 1]) / (e[t, 1, 0] * rest + e[t, 0, 0]))
        return below, up, whole

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being content."""
        return [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in self.messages(nodes)[2]]

    def main_text(self, page: str | None) -> str:
        """The page's content blocks, joined by spaces; empty if there are none."""
        nodes = parse(page)
        return " ".join([n.text for n, odds in zip(nodes, self.messages(nodes)[2]) if n.text and odds > 0])


def fit(pages: list[str], rounds: int = 60) -> ContentModel:
    """Fits the model on pages whose elements say in ``data-main`` whether they are content."""
    trees = [parse(page) for page in pages]
    model = ContentModel(defaultdict(float), {(t, a, b): 0.0 for t in (False, True) for a in (0, 1) for b in (0, 1)})
    seen: dict = defaultdict(lambda: 1e-6)
    for _ in range(rounds):
        slope: dict = defaultdict(float)
        for nodes in trees:
            below, up, whole = model.messages(nodes)
            for i, node in enumerate(nodes):
                miss = node.main - 1 / (1 + math.exp(-max(-50.0, min(50.0, whole[i]))))
                for f in node.features:
                    slope[f] += miss
                if i:
                    parent = whole[node.parent] - up[i]
                    joint = {
                        (t, a, b): math.exp(max(-60.0, min(60.0, a * parent + b * below[i] + v)))
                        for (t, a, b), v in model.agreement.items()
                        if t == (not node.tag)
                    }
                    total = sum(joint.values())
                    slope[not node.tag, nodes[node.parent].main, node.main] += 1
                    for pair, share in joint.items():
                        slope[pair] -= share / total
        for name, value in slope.items():
            table = model.agreement if isinstance(name, tuple) else model.weights
            value -= 0.05 * table[name]
            seen[name] += value * value
            table[name] += 1.5 * value / math.sqrt(seen[name])
    return ContentModel(dict(model.weights), model.agreement)


#: Ways in which pages mark their parts: an element and its class or id names.
MAIN = "article;article;main;div;div content;div post content;div entry content;section article body;div story;div text;div main;td".split(";")
OTHER = {
    "links": "nav;div menu;ul navigation;div breadcrumb;div nav;ul menu;div tags;div share;div social;div related;div pagination".split(";"),
    "prose": (
        "div ad;div ads;div advert;div advertisement;aside;aside sidebar;div sidebar;div widget;div sponsored;div promo;div banner;"
        "div cookie notice;div notice;div consent;div newsletter;div alert;div popup;header;div header;div masthead;dialog"
    ).split(";"),
    "comments": "div disqus thread;section comments;div comments;div comment list;ol comments;div discussion;div responses;div replies".split(";"),
    "form": "form;form search;div form;form subscribe;form login".split(";"),
    "footer": "footer;div footer;div copyright;div legal;footer site".split(";"),
}


def labelled_pages(n: int = 400, seed: int = 5) -> list[str]:
    """Invented pages in many layouts whose elements are labelled as content or not.

    A third of the pages have plain elements without names, so that only their text tells.
    """
    rng = random.Random(seed)
    plain = False
    word = lambda: "".join(rng.choice("aeiou") + rng.choice("bdfglmnprst") for _ in range(rng.randint(1, 4)))

    def sentences(most: int) -> str:
        lines = (" ".join(word() for _ in range(rng.randint(1, 14))).capitalize() + "." for _ in range(rng.randint(1, most)))
        return " ".join(lines)

    def element(sort: str, inside: str, main: int) -> str:
        tag, _, names = ("div " if plain else sort).partition(" ")
        named = f' {rng.choice(["class", "id"])}="{rng.choice(["-", " ", "_"]).join(names.split())}"' if names else ""
        return f'<{tag}{named} data-main="{main}">{inside}</{tag}>'

    def other(kind: str) -> str:
        sort = rng.choice(OTHER[kind])
        if kind == "links":
            inside = "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(rng.randint(2, 9)))
            inside = rng.choice([inside, f"<ul>{inside}</ul>", inside.replace("<li>", " ").replace("</li>", "")])
        elif kind == "comments":
            reply = rng.choice(["div comment", "li comment", "article comment", "div reply"])
            inside = "".join(element(reply, f"<p>{sentences(4)}</p>", 0) for _ in range(rng.randint(1, 5)))
        elif kind == "form":
            inside = f"<p>{sentences(1)}</p><input name=q><button>{word()}</button>"
        elif kind == "footer":
            inside = rng.choice(["", "&copy; "]) + f"{word()} &middot; <a href=/>{word()}</a>"
        else:
            inside = rng.choice(["{}", "<p>{}</p>", "<h3>{}</h3>", "<div>{}</div>"]).format(sentences(4))
        return element(sort, inside, 0)

    def article(wrapped: bool = True) -> str:
        blocks = [f"<h1>{sentences(1)[:-1]}</h1>"]
        for _ in range(rng.choice([3, 4, 8, 12] if plain else [1, 2, 4, 8, 12])):
            if rng.random() < 0.06:
                blocks.append("<ul>" + "".join(f"<li><a href=/{word()}>{sentences(1)[:-1]}</a></li>" for _ in range(rng.randint(1, 4))) + "</ul>")
            shape = rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"])
            text = rng.choice([word(), sentences(1), sentences(6), sentences(6)])
            if rng.random() < 0.2:
                text = f"{sentences(1)[:-1]} <a href=/{word()}>{word()} {word()}</a> {text}"
            blocks.append(shape.format(text if rng.random() < 0.7 else text[:-1]))
            if rng.random() < 0.08 and not plain:
                blocks.append(other(rng.choice(["links", "prose", "form"])))
        inside = "".join(blocks[rng.random() < 0.2 :])
        return element(rng.choice(MAIN), inside, 1) if wrapped else inside

    def page() -> str:
        nonlocal plain
        plain = rng.random() < 0.33
        if plain and rng.random() < 0.3:
            return f'<html data-main="1"><body>{article(False)}</body></html>'
        if rng.random() < 0.1:  # nothing but the article
            return f'<html data-main="1">{article()}</html>' if rng.random() < 0.5 else f'<p data-main="1">{sentences(9)}</p>'
        before = [other(rng.choice(["links"] if plain else ["links", "prose", "form"])) for _ in range(rng.randint(1, 4))]
        after = [other(rng.choice(["links", "form"] if plain else ["links", "prose", "comments", "form"])) for _ in range(rng.randint(0, 3))]
        inside = "".join([*before, article(), *after, other("footer")])
        return f"<html><body>{inside if rng.random() < 0.6 else f'<div class=page>{inside}</div>'}</body></html>"

    return [page() for _ in range(n)]


@lru_cache(maxsize=1)
def default_model() -> ContentModel:
    """The model fitted on ``labelled_pages``."""
    return fit(labelled_pages())


def main_text(page: Column, model: ContentModel | None = None) -> Column:
    """The main text of a whole HTML page: its content blocks in page order.

    White space inside a block becomes one space, and blocks are joined by one space.
    A null or empty page, and one without content, gives an empty text.
    """
    model = model or default_model()

    bound_batches()

    @F.arrow_udf("string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.main_text(x.as_py()) for x in batch], pa.string())

    return found(page)
