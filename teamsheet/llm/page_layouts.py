"""Makes labelled example pages in many layouts, to train the block labeller.

The layouts combine the element and class names that sites use for articles and for what surrounds
them. The words are random, so the labeller learns from structure and from typical page furniture.
"""

from __future__ import annotations

import random

ARTICLE = ("<article>", "<main>", "<div class='content'>", "<div class='post body'>", "<div id='story'>", "<div class='entry text'>", "<section class='article'>")
FURNITURE = {
    "<nav>": "home menu about contact", "<header>": "home search login", "<footer>": "copyright © terms privacy", "<aside>": "related more popular",
    "<div class='ad'>": "sponsored buy offer", "<div class='advert banner'>": "sponsored sale", "<div class='promo'>": "subscribe offer", "<div class='sponsored'>": "partner offer",
    "<div class='sidebar'>": "related popular archive", "<div class='widget'>": "recent tags", "<div class='related'>": "read more also", "<div class='cookie notice'>": "we use cookies accept",
    "<div class='notice'>": "please note accept", "<div class='consent'>": "accept privacy", "<form>": "email name send search", "<div class='newsletter'>": "subscribe email",
    "<div class='comments'>": "reply says comment", "<section id='comments'>": "reply says comment", "<div class='comment'>": "reply says", "<ul class='menu'>": "home about", "<div class='breadcrumb'>": "home",
    "<div class='share social'>": "share tweet", "<div class='pagination'>": "next previous", "<div class='footer'>": "copyright terms", "<div class='header'>": "home login", "<div class='navigation'>": "home about",
}

_USUAL = sorted({word for usual in FURNITURE.values() for word in usual.split()})


def _words(rng: random.Random, n: int) -> str:
    made = ["".join(rng.choices("aeiounrstlmdéüñ", k=rng.randint(1, 9))) for _ in range(n)]
    if rng.random() < 0.4:
        made[:2] = rng.sample(_USUAL, 2)
    return " ".join(made).capitalize() + rng.choice((".", ".", "", "!"))


def _furniture(rng: random.Random) -> list[tuple[str, bool]]:
    opening, usual = rng.choice(list(FURNITURE.items()))
    tag = opening[1:-1].split()[0]
    out = [(opening, False)]
    for _ in range(rng.choice((1, 1, 2, 3, 6))):
        text = " ".join(rng.sample(usual.split(), 1)) + " " if rng.random() < 0.4 else ""
        text += _words(rng, rng.choice((1, 2, 3, 8, 15, 40)))
        inner = rng.choice(("<p>{}</p>", "<li><a href='/'>{}</a></li>", "<div>{}</div>", "{}", "<h3>{}</h3>", "<p>{}</p>"))
        out.append((inner.format(text), False))
    return [*out, (f"</{tag}>", False)]


def example_page(rng: random.Random) -> list[tuple[str, bool]]:
    """Pieces of a page in order, each with whether its text belongs to the article."""
    opening = rng.choice(ARTICLE)
    body = [(opening, False), (f"<h1>{_words(rng, rng.choice((1, 1, 2, 5, 9, 14)))}</h1>", True)]
    for _ in range(rng.choice((1, 2, 4, 8, 14))):
        if rng.random() < 0.12:
            body += _furniture(rng)
        inner = rng.choice(("<p>{}</p>",) * 6 + ("<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<div>{}</div>"))
        body.append((inner.format(_words(rng, rng.choice((1, 2, 5, 12, 30, 60)))), True))
    body.append((f"</{opening[1:-1].split()[0]}>", False))
    before, after = ([x for _ in range(rng.randint(0, 4)) for x in _furniture(rng)] for _ in range(2))
    wrapper = rng.choice(("", "<div id='page'>", "<div class='wrapper'>", "<div>"))
    return [("<html><body>", False), (wrapper, False), *before, *body, *after]
