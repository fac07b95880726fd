"""Randomly generated web pages with known article text. All texts and URLs are synthetic."""

from __future__ import annotations

import random

from tests.llm.corpus import generate_prose

# How page sections are marked up: semantic elements, descriptive class names, opaque class names, or no markers.
STYLES = ("elements", "names", "codes", "plain", "table")

_ELEMENTS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "post": "article",
}


class SyntheticPage:
    """A page generated from ``seed``, with its ``html`` and the expected text ``blocks`` of its article."""

    def __init__(self, seed: int, style: str) -> None:
        self._pick = random.Random(seed)
        self._style = style
        self.blocks: list[str] = []
        header = self._part(
            "header",
            f"<div>{self._words(2, 6)}</div>{self._part('menu', self._links())}",
        )
        header += self._sometimes(
            self._part("notice", f"<p>{self._words(15, 45)}</p><button>OK</button>")
        )
        content = (
            self._article()
            + self._sometimes(self._comments())
            + self._sometimes(self._form())
        )
        sidebar = self._part(
            "sidebar",
            f"<h3>{self._words(1, 3)}</h3>{self._links()}<p>{self._words(8, 50)}</p>",
        )
        footer = self._part("footer", f"<p>{self._words(5, 40)}</p>{self._links()}")
        columns = self._pick.sample([content, sidebar], 2)
        if style == "table":
            body = "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}</table>".format(
                header, *columns, footer
            )
        else:
            template = self._pick.choice(
                [
                    "{}{}{}{}",
                    "{}<div>{}{}</div>{}",
                    "{}<div><div>{}</div><div>{}</div></div>{}",
                ]
            )
            body = template.format(header, *columns, footer)
        self.html = f"<html><head><title>{self._words(2, 6)}</title></head><body>{body}</body></html>"

    def _article(self) -> str:
        tag = self._pick.choice(["p", "p", "div"])
        title = self._block(self._pick.choice(["h1", "h1", "h2"]), 3, 9)
        body = self._block(tag, 25, 120)
        for _ in range(self._pick.randint(1, 7)):
            body += self._interlude() + self._block(tag, 3, 120)
        return self._part(
            "post", title + self._pick.choice([body, self._part("text", body)])
        )

    def _interlude(self) -> str:
        match self._pick.randrange(10):
            case 0:
                return self._block("h2", 2, 6)
            case 1:
                return f"<ul>{''.join(self._block('li', 2, 15) for _ in range(4))}</ul>"
            case 2:
                return f"<blockquote>{self._block('p', 10, 40)}</blockquote>"
            case 3:
                return self._part(
                    "advert",
                    f'<a href="/buy"><img src="a.png">{self._words(3, 10)}</a>',
                )
            case _:
                return ""

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        self.blocks.append(self._words(min_words, max_words))
        inline_templates = ["{}", "<b>{}</b>", '<a href="/more">{}</a>']
        first, *rest = self.blocks[-1].split()
        formatted_words = (
            self._pick.choices(inline_templates, [40, 1, 1])[0].format(word)
            for word in rest
        )
        return f"<{tag}>{first} {' '.join(formatted_words)}</{tag}>"

    def _comments(self) -> str:
        def render_comment() -> str:
            return f'<div><a href="/reader">{self._words(1, 2)}</a> 2 days ago</div><p>{self._words(5, 110)}</p>'

        thread = "".join(
            self._part("comment", render_comment())
            for _ in range(self._pick.randint(1, 12))
        )
        return self._part("comments", f"<h3>{self._words(1, 2)}</h3>{thread}")

    def _form(self) -> str:
        return f"<form><p>{self._words(5, 25)}</p><input name=mail><button>{self._words(1, 2)}</button></form>"

    def _links(self) -> str:
        items = (
            f'<li><a href="/{n}">{self._words(1, 6)}</a></li>'
            for n in range(self._pick.randint(3, 10))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _part(self, role: str, inner_html: str) -> str:
        if self._style == "elements" and role in _ELEMENTS:
            return f"<{_ELEMENTS[role]}>{inner_html}</{_ELEMENTS[role]}>"
        class_name = {
            "elements": role,
            "names": role,
            "codes": f"c{sum(role.encode())}",
        }.get(self._style)
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if class_name
            else f"<div>{inner_html}</div>"
        )

    def _sometimes(self, html: str) -> str:
        return self._pick.choice([html, html, ""])

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_prose(
            self._pick.getrandbits(32), self._pick.randint(min_words, max_words)
        )
