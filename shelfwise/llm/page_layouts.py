"""Made-up web pages whose main text is known, to teach the labeller of blocks.

No collection of pages comes with its main text marked, so pages are drawn from the ways in which sites are built:
sections of known kinds, in usual orders, with telling or meaningless names, now and then unclosed or cut off. Words are
random syllables; only the set phrases of menus, notices and the like are real ones, in the languages of the corpus.
"""

from __future__ import annotations

import numpy as np

#: Starts each block that belongs to the main text; a private character, so no text holds it by chance.
MAIN = "\ue000"

_SYLLABLES = ("the an er ing on re ha to of in ti es th en und die ich sch ge ver ein le la que eau ment tion ou é è un de los ar "
              "ción para el ñ or ß ä ü ö st ed is at").split()
_NAMES = {
    "main": "content article post entry story text body main page-content article-body post-text entry-content artikel contenu",
    "menu": "nav menu navbar main-menu breadcrumb topnav navigation links tabs",
    "head": "header masthead top site-header banner-top branding",
    "foot": "footer site-footer bottom colophon copyright legal fuss",
    "side": "sidebar aside related widget side-column recommended more-stories teaser",
    "notice": "cookie cookie-banner notice consent gdpr alert newsletter popup message",
    "advert": "ad ads advert advertisement sponsored promo banner ad-slot anzeige",
    "form": "search login form signup subscribe-form contact-form",
    "comments": "comments comment-list responses discussion replies kommentare reader-comments",
}
_TAGS = {"menu": "nav div ul", "head": "header div", "foot": "footer div", "side": "aside div section", "notice": "div section aside",
         "advert": "div aside ins section", "form": "form div", "comments": "section div ol", "main": "article main div section td"}
_PHRASES = {
    "menu": ["Home", "News", "Contact", "About us", "Startseite", "Kontakt", "Accueil", "Inicio", "Contacto", "Next", "»"],
    "head": ["Welcome to", "Willkommen bei", "Bienvenue", "Bienvenidos"],
    "foot": ["©", "All rights reserved.", "Privacy", "Impressum", "Mentions légales", "Aviso legal", "·"],
    "side": ["Related", "Most read", "Meistgelesen", "À lire aussi", "Lo más leído", "Read more"],
    "notice": ["We use cookies", "Wir verwenden Cookies", "Nous utilisons des cookies", "Usamos cookies", "Accept", "Subscribe"],
    "advert": ["Advertisement", "Anzeige", "Publicité", "Publicidad", "Sponsored", "Buy now"],
    "form": ["Search", "Log in", "Password", "E-mail", "Suche", "Rechercher", "Buscar", "Send"],
    "comments": ["Comments", "Reply", "Kommentare", "Commentaires", "Comentarios", "says:", "Posted by"],
}


_WORDS = ["".join(_SYLLABLES[i] for i in row[:1 + n % 3])
          for n, row in enumerate(np.random.default_rng(5).integers(len(_SYLLABLES), size=(6000, 3)))]


class _Page:
    def __init__(self, rng: np.random.Generator):
        self.rng = rng
        self.telling = rng.random() < 0.8  # whether the site's names say what a section is
        self.shown = rng.random() < 0.8  # whether its elements do

    def pick(self, options):
        return options[self.rng.integers(len(options))]

    def words(self, least: int, most: int) -> str:
        count = int(np.exp(self.rng.uniform(np.log(least), np.log(most + 1))))
        words = [_WORDS[i] for i in self.rng.integers(len(_WORDS), size=max(count, 1))]
        for i in range(0, len(words), int(self.rng.integers(4, 15))):
            words[i] = words[i].capitalize()
            if i:
                words[i - 1] += self.pick([".", ".", ",", "?", ";"])
        return " ".join(words) + self.pick([".", ".", ".", "", "!"])

    def inside(self, kind: str, content: str, within: bool = False) -> str:
        """``content`` in an element that a site might use for a section of this kind.

        A section ``within`` the main text always has a telling name, as nothing else would set it apart.
        """
        tag = self.pick(_TAGS[kind].split()) if self.shown else "div"
        telling = self.telling or within
        name = self.pick(_NAMES[kind].split()) if telling else self.pick(["", f"c{self.rng.integers(99)}", "row", "box"])
        attribute = f' {self.pick(["class", "class", "id"])}="{name}"' if name and (within or self.rng.random() < 0.9) else ""
        wrapped = f"<{tag}{attribute}>{content}</{tag}>"
        return f'<div class="{self.pick(["row", "wrap", "inner", "container"])}">{wrapped}</div>' if self.rng.random() < 0.2 else wrapped

    def aside(self, kind: str, within: bool = False) -> str:
        """A section of text around the main one."""
        phrases, rng = _PHRASES[kind], self.rng
        if kind == "menu" or kind == "side" and rng.random() < 0.5:
            items = [self.pick(phrases) if rng.random() < 0.3 else self.words(1, 4 if kind == "menu" else 12).rstrip(".")
                     for _ in range(rng.integers(2, 12))]
            links = [f'<a href="/{i}">{item}</a>' for i, item in enumerate(items)]
            return self.inside(kind, "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if rng.random() < 0.7 else " | ".join(links), within)
        if kind == "form":
            return self.inside(kind, f"<label>{self.pick(phrases)}</label><input><button>{self.pick(phrases)}</button>", within)
        if kind == "comments":
            items = [f"<li><b>{self.words(1, 2)}</b> {self.pick(phrases)}<p>{self.words(2, 80)}</p></li>" for _ in range(rng.integers(1, 9))]
            return self.inside(kind, f"<h3>{self.pick(phrases)}</h3><ul>{''.join(items)}</ul>", within)
        texts = [self.words(2, 30) if rng.random() < 0.6 else f"{self.pick(phrases)} {self.words(1, 12)}" for _ in range(rng.integers(1, 4))]
        return self.inside(kind, texts[0] if len(texts) == 1 else "".join(f"<p>{text}</p>" for text in texts), within)

    def odd_text(self) -> str:
        """A paragraph whose words alone would not pass for an article's: lists, repeats, marks, phrases of other sections."""
        word, rng = self.pick(_WORDS), self.rng
        words = self.words(2, 20).split(" ")
        return [" | ".join(words), " ".join([word] * len(words)), "".join(f"{w}{self.pick(['%%%', '***', '&amp;', ' 12', '@x.org'])} " for w in words),
                self.pick(_PHRASES[self.pick(list(_PHRASES))]), word.capitalize() + ".",
                f"{self.words(1, 9)} {self.pick(_PHRASES[self.pick(list(_PHRASES))])}"][rng.integers(6)]

    def main_text(self) -> str:
        rng = self.rng
        parts = [f"<h1>{MAIN}{self.words(2, 14)}</h1>"] if rng.random() < 0.85 else []
        for _ in range(int(np.exp(rng.uniform(0, 4.2)))):
            kind = rng.random()
            if kind < 0.8:
                unclosed = rng.random() < 0.1
                text = self.odd_text() if rng.random() < 0.15 else self.words(1, 150)
                parts.append(f"<p>{'<b>' if unclosed else ''}{MAIN}{text}{'<br>' if unclosed else '</p>'}")
            elif kind < 0.88:
                tag = self.pick(["h2", "h3", "blockquote", "pre", "figcaption", "div"])
                parts.append(f"<{tag}>{MAIN}{self.words(1, 20)}</{tag}>")
            elif kind < 0.94:
                items = "".join(f"<li>{MAIN}{self.words(1, 25)}</li>" for _ in range(rng.integers(1, 7)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.97:
                cells = "".join(f"<tr><td>{MAIN}{self.words(1, 4)}<td>{MAIN}{self.words(1, 6)}</tr>" for _ in range(rng.integers(1, 6)))
                parts.append(f"<table>{cells}</table>")
            else:
                parts.append(self.aside(self.pick(["advert", "side", "notice", "menu"]), within=True))
        if rng.random() < 0.15:
            parts.append(self.aside("comments", within=True))
        return self.inside("main", "".join(parts))

    def html(self) -> str:
        rng = self.rng
        before = ["menu", "head", "notice", "advert", "side", "form"]
        after = ["foot", "comments", "side", "advert", "menu", "notice", "form"]
        top = [self.aside(kind) for kind in before if rng.random() < 0.45]
        bottom = [self.aside(kind) for kind in after if rng.random() < 0.4]
        rng.shuffle(top)
        rng.shuffle(bottom)
        if rng.random() < 0.6:
            bottom.append(self.aside("foot"))
        page = "<html><body>" + "".join(top) + self.main_text() + "".join(bottom) + "</body></html>"
        return page[:int(rng.integers(len(page) // 2, len(page)))] if rng.random() < 0.1 else page


def made_up_page(rng: np.random.Generator) -> str:
    """A page in which :data:`MAIN` starts each block of the main text."""
    return _Page(rng).html()
