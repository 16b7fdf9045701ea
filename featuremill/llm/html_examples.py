"""Synthetic training data for the default block classifier.

Pages are assembled from common site components in one of three markup styles: semantic tags, containers with
descriptive class names, or plain containers. The features ignore word meaning, so the words encode the label.
"""

from __future__ import annotations

import random
from itertools import batched

import numpy as np

from featuremill.llm.html_blocks import page_blocks

MAIN_WORD, OTHER_WORD = "story", "filler"
STYLES = ("semantic", "named", "plain")


class ExamplePage:
    """Generates a synthetic web page from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.style = STYLES[seed % len(STYLES)]

    def words(self, min_words: int, max_words: int, word: str = OTHER_WORD) -> str:
        """Repeat ``word`` between ``min_words`` and ``max_words`` times, sampling the count log-uniformly."""
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self.random.random())
        )

    def link(self, max_words: int, word: str = OTHER_WORD) -> str:
        """Generate a link with up to ``max_words`` words."""
        return f'<a href="/">{self.words(1, max_words, word)}</a>'

    def links(self, max_words: int) -> str:
        """Generate several links, either as a list or on a single line."""
        links = [self.link(max_words) for _ in range(self.random.randint(2, 7))]
        return self.random.choice(
            [
                "<ul><li>" + "<li>".join(links) + "</ul>",
                f"<div>{' | '.join(links)}</div>",
            ]
        )

    def part(
        self, tag: str, class_name: str, content: str, probability: float = 1
    ) -> str:
        """Wrap ``content`` in the page's markup style with the given ``probability``, or return an empty string."""
        if self.random.random() > probability:
            return ""
        if self.style == "semantic" and tag != "div":
            return f"<{tag}>{content}</{tag}>"
        return (
            f"<div>{content}</div>"
            if self.is_unnamed()
            else f'<div class="{class_name}">{content}</div>'
        )

    def is_unnamed(self) -> bool:
        """Decide whether to omit a component's class name, as even well-structured pages sometimes do."""
        return self.style == "plain" or self.random.random() < 0.25

    def passage(self) -> str:
        """Generate one article passage, such as a paragraph, list or table."""
        text = self.words(8, 200, MAIN_WORD)
        phrases = [self.words(1, 12, MAIN_WORD) for _ in range(3)]
        choices = {
            f"<p>{text}</p>": 10,
            f"<p>{phrases[0]}</p>": 4,
            f"<p>{phrases[0]} {self.link(8, MAIN_WORD)} {self.random.choice(['', text])}</p>": 3,
            f"<p>{self.link(8, MAIN_WORD)}</p><p>{text}</p>": 0.5,
            f"<h2>{phrases[0]}</h2><p>{text}</p>": 2,
            f"<ul><li>{'<li>'.join(phrases)}</ul>": 1,
            f"<ul><li>{phrases[0]} {self.link(2, MAIN_WORD)}<li>{phrases[1]}</ul>": 0.5,
            f"<table><tr><td>{'<td>'.join(phrases)}</table>": 0.5,
            f"<blockquote>{text}</blockquote>": 1,
            f"<div>{self.words(1, 100, MAIN_WORD)}</div>": 1.5,
        }
        return self.random.choices(list(choices), choices.values())[0]

    def article(self) -> str:
        """Generate the headline and passages, interleaved with ads and link lists."""
        passages = [
            self.passage() for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12]))
        ]
        caption_tag = self.random.choice(["p", "div", "h4"])
        section = f"<h2>{self.words(1, 6, MAIN_WORD)}</h2><p>{self.words(12, 120, MAIN_WORD)}</p>"
        aside_html = "".join(
            [f"<p>{self.link(4)}</p>", *(self.passage() for _ in range(4))]
        )
        inserts = [
            f'<div class="ad"><p>{self.words(2, 200)}</p></div>',
            self.links(6),
            f"<aside>{aside_html.replace(MAIN_WORD, OTHER_WORD)}</aside>",
            # These names can mark either article sections or boilerplate, so only the text distinguishes them.
            f'<section id="discussion">{section}{self.passage()}</section>',
            f'<div class="share"><{caption_tag}>{self.words(1, 4)}</{caption_tag}>{self.links(3)}</div>',
        ]
        for insert in inserts:
            if self.random.random() < 0.25:
                passages.insert(self.random.randint(1, len(passages)), insert)
        if wrapper_tag := self.random.choice(["", "", "", "section", "div"]):
            passages = [
                f"<{wrapper_tag}>{''.join(group)}</{wrapper_tag}>"
                for group in batched(passages, 3)
            ]
        headline = f"<h1>{self.words(1, 14, MAIN_WORD)}</h1>"
        headline_layouts = [
            ("", headline),
            ("", f"<div>{headline}</div>"),
            (headline, ""),
            ("", ""),
        ]
        before, inside = self.random.choices(headline_layouts, [5, 2, 1, 2])[0]
        return before + self.part(
            self.random.choice(["article", "main"]), "post", inside + "".join(passages)
        )

    def html(self) -> str:
        """Generate the full HTML document."""
        comments = (
            f"<div><div>{self.random.choice([self.link(2), self.words(1, 6)])}</div><p>{self.words(2, 200)}</p></div>"
            for _ in range(self.random.randint(1, 5))
        )
        title = self.random.choice(
            [self.link(3), f"<h1>{self.link(3)}</h1>", f"<h1>{self.words(1, 14)}</h1>"]
        )
        before = [
            self.part(
                "div",
                "cookie-notice",
                f"<p>{self.words(8, 50)} {self.link(2)}</p>",
                0.4,
            ),
            self.part(
                "header",
                "header",
                title + self.random.choice(["", f"<div>{self.words(2, 14)}</div>"]),
                0.6,
            ),
            self.part("nav", "menu", self.links(3), 0.9),
            self.part("div", "advert", self.words(1, 40), 0.5),
        ]
        after = [
            self.part(
                "div",
                "teaser",
                f"<h3>{self.link(9)}</h3><p>{self.words(8, 40)}</p>",
                0.3,
            ),
            self.part(
                "div",
                "comments",
                f"<h3>{self.words(1, 3)}</h3>{''.join(comments)}",
                0.5,
            ),
            self.part(
                "aside",
                "sidebar",
                f"<h3>{self.words(1, 4)}</h3><p>{self.words(5, 200)}{self.links(9)}",
                0.6,
            ),
            self.part(
                "form",
                "newsletter",
                f"<p>{self.words(3, 25)}</p><button>{self.words(1, 2)}</button>",
                0.3,
            ),
        ]
        self.random.shuffle(before)
        self.random.shuffle(after)
        footer = self.part(
            "footer",
            "footer",
            self.random.choice(["", self.links(2)]) + self.words(3, 30),
            0.9,
        )
        # Simulate print views and fragments, which omit the boilerplate before the article, after it, or both.
        prefix, suffix = (
            "".join(parts) if self.random.random() < 0.75 else ""
            for parts in (before, [*after, footer])
        )
        return f"<html><body>{prefix}{self.article()}{suffix}</body></html>"


def generate_example_blocks(n_pages: int = 450) -> tuple[np.ndarray, np.ndarray]:
    """Return the block feature matrix and main text labels for ``n_pages`` synthetic pages."""
    parsed = [page_blocks(ExamplePage(seed).html()) for seed in range(n_pages)]
    labels = [text.startswith(MAIN_WORD) for texts, _ in parsed for text in texts]
    return np.array([row for _, rows in parsed for row in rows], float), np.array(
        labels
    )
