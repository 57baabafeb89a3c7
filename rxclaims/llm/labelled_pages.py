"""Made-up web pages whose main text is known, to train the extraction of main text on.

Each page is put together from parts that real pages have: an article in one of several usual
containers, and menus, notices, adverts, forms, sidebars and reader comments around and inside it. The
words mean nothing; tags, class names, lengths, links and set phrases are what there is to learn.
"""

from __future__ import annotations

import random

CONTAINERS = [
    '<article>{}</article>', '<article class="post">{}</article>', '<main><article>{}</article></main>', "<main>{}</main>", '<main id="content">{}</main>',
    '<div id="content">{}</div>', '<div class="article-body">{}</div>', '<div class="post-content entry">{}</div>', '<section class="story">{}</section>',
    '<div class="main"><div class="text">{}</div></div>', '<div role="main">{}</div>', '<div class="page"><div>{}</div></div>', "{}",
]
# Parts that are no main text, by where they stand. S is a sentence or more, W a few words, N a list of links.
BEFORE = [
    '<header><a href="/">W</a></header>', '<header class="site-header"><h1>W</h1><p>S</p></header>', "<nav><ul>N</ul></nav>", '<div class="menu navigation"><ul>N</ul></div>',
    '<div id="nav">N</div>', '<div class="topbar header">W N</div>', '<ol class="breadcrumb">N</ol>', '<div class="breadcrumbs"><a href="/">W</a> &raquo; W</div>',
    '<div class="cookie-notice">We use cookies. S <button>Accept all</button></div>', '<div id="consent" class="banner"><p>This site uses cookies. S</p></div>',
    '<div class="notice alert">S</div>', '<form action="/search"><input name="q"><button>Search</button></form>', '<div role="navigation">N</div>',
]
ANYWHERE = [
    '<div class="ad">S</div>', '<div class="ads"><p>S</p></div>', '<div class="advert advertisement">Advertisement S</div>', '<div id="ad-top" class="sponsored"><a href="/">S</a></div>',
    '<div class="promo">S</div>', '<aside><h3>W</h3><p>S</p></aside>', '<div class="sidebar widget"><h3>W</h3><ul>N</ul></div>', '<div class="sidebar"><p>S</p></div>',
    '<aside class="related"><h4>Related articles</h4><ul>N</ul></aside>', '<div class="related-posts"><h3>Read more</h3><p>S</p></div>', '<div class="share social">Share N</div>',
    '<form class="newsletter"><p>Subscribe to our newsletter. S</p><label>E-mail</label><button>Sign up</button></form>', '<div class="newsletter signup"><p>S</p></div>',
    '<form><label>W</label><textarea>W</textarea><select><option>W</option><option>W</option></select></form>', '<div class="popup modal">S</div>',
]
AFTER = [
    "<footer>&copy; W &middot; S</footer>", "<footer><p>S</p><ul>N</ul></footer>", '<div id="footer" class="copyright">&copy; 2024 W. All rights reserved.</div>', '<div class="footer">N S</div>',
    '<section class="comments"><h2>3 comments</h2><div class="comment"><b>W</b><p>S</p></div><div class="comment"><p>S</p><p>S</p></div></section>',
    '<div id="comments"><h3>Leave a comment</h3><ul><li class="comment">S</li><li class="comment">S</li></ul></div>', '<div class="reader-comments replies"><p>S</p><p>S</p></div>',
    '<ol class="commentlist discussion"><li><cite>W</cite> says: <p>S</p></li></ol>', '<div class="responses"><article class="comment"><p>S</p></article></div>',
]
COMMON = "a all and at for from here in is it more no not of on or our read the this to uses we with you your 1 2 3 10 2024".split()
# Parts of an article besides its paragraphs.
INSIDE = ["<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul>{}</ul>", "<ol>{}</ol>", "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>", "<pre>{}</pre>", "<div>{}</div>"]


def _words(rng: random.Random, count: int) -> str:
    """Some invented words, with common ones between them, which then tell nothing."""
    syllables = ["an", "en", "th", "or", "st", "il", "é", "qu", "ra", "do"]
    return " ".join(rng.choice(COMMON) if rng.random() < 0.3 else "".join(rng.choices(syllables, k=rng.randint(4, 7))) for _ in range(count))


def _sentences(rng: random.Random, count: int) -> str:
    return " ".join(_words(rng, rng.randint(2, 18)).capitalize() + rng.choice([".", ".", ".", "?", ",", ""]) for _ in range(count))


def _filled(rng: random.Random, part: str) -> str:
    """A part with its letters S, W and N replaced."""
    out = []
    for piece in part.replace(">", "> ").replace("<", " <").split(" "):
        if piece == "N":
            piece = "".join(f'<li><a href="/x">{_words(rng, rng.randint(1, 3))}</a></li>' for _ in range(rng.randint(2, 8)))
        elif piece.strip(".") in ("S", "W"):
            piece = _sentences(rng, rng.choice([1, 1, 2, 5])) if "S" in piece else _words(rng, rng.randint(1, 4))
        out.append(piece)
    return " ".join(out)


def labelled_pages(count: int = 300, seed: int = 1) -> list[tuple[str, list[str]]]:
    """``count`` pages, each with the lines of its main text."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        title = _words(rng, rng.randint(1, 12)).capitalize()
        lines, inner = [title], [rng.choice(["<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>"] if rng.random() < 0.2 else ["<h1>{}</h1>"]).format(title)]
        for _ in range(rng.randint(1, 12)):
            text = _sentences(rng, rng.choice([1, 2, 4, 8]))
            lines.append(text)
            part = rng.choice(INSIDE if rng.random() < 0.3 else ["<p>{}</p>", "<p>{}", "<p><b>{}<br></p>"])
            if part[:3] in ("<ul", "<ol"):
                items = [text, *(_sentences(rng, 1) for _ in range(rng.randint(0, 5)))]
                lines += items[1:]
                text = "".join(f"<li>{item}</li>" for item in items)
            inner.append(part.format(text))
            if rng.random() < 0.05:
                inner.append(_filled(rng, rng.choice(ANYWHERE)))
        before = [_filled(rng, p) for p in rng.sample(BEFORE + ANYWHERE, rng.randint(0, 4))]
        after = [_filled(rng, p) for p in rng.sample(AFTER + ANYWHERE, rng.randint(0, 4))]
        pages.append(("<body>" + "".join([*before, rng.choice(CONTAINERS).format("".join(inner)), *after]), lines))
    return pages
