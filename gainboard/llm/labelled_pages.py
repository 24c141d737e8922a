"""Labelled pages on which the main-text model is trained.

The pages are made up. Elements marked ``data-main`` hold main text, with all
that is inside them unless marked ``data-rest``; everything else is not.
Between them they show the usual ways to lay out an article with its menus,
sidebars, notices, adverts, forms and reader comments.
"""

SENTENCES = (
    "The river rose again in the night and the lower road was closed until noon.",
    "Repairs took a week.",
    "Nobody in the village could say when the bridge had been built, though most agreed that it was older than the "
    "mill, and the mill had been there before anyone's grandparents were born.",
    "Yes.",
    "The council met twice, argued about the cost, and in the end voted to keep the old stones where they were.",
    "A second survey, published in spring, put the number far higher than the first one had.",
)
TITLES = ("Why the old bridge in the valley will stay where it is, for now", "The bridge", "Yes.", "Repairs took a week, "
          "and nobody in the village could say when it had been built, though most agreed", "A river", "Old stones stay")


def _text(start: int, paragraphs: int) -> str:
    """Paragraphs of different lengths, with the odd link, emphasis, list and quotation; or just one."""
    if start % 6 == 5:
        return f"<p>{SENTENCES[start]}</p>"
    parts = []
    for i in range(start, start + paragraphs):
        words = " ".join(SENTENCES[(i + j) % len(SENTENCES)] for j in range(i % 4 + 1))
        parts.append(f"<p>{words}</p>" if i % 5 else f'<p><b>{words}</b> See <a href="/map">the map</a>.</p>')
    parts.insert(1, "<ul><li>old stones</li><li>new <a href='/road'>road</a></li></ul>" if start % 2 else
                 "<blockquote><p>We will build it again.</p></blockquote><h2>Afterwards</h2>")
    return "".join(parts)


MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About us</a></li></ul>"
ADVERT = "Buy two lamps and get the third one for free, this week only."
COMMENT = "<p>I grew up there and remember the old road well. Thank you for writing this.</p>"
FORM = "<form><p>Enter your address to get our letter.</p><label>Address</label><input><button>Send</button></form>"

PAGES = tuple(page for n in range(6) for page in (
    f"<html><body><nav>{MENU}</nav><div class='ad'>{ADVERT}</div><article data-main><h1>{TITLES[n]}</h1>{_text(n, 6)}"
    f"<section class='comments' data-rest><h3>Comments</h3>{COMMENT}</section>"
    f"</article><footer>&copy; The Valley Post. {ADVERT}</footer></body></html>",
    f"<html><body><header><h1>The Valley Post</h1><p>News since 1902</p><nav>{MENU}</nav></header><main>"
    f"<article data-main><header><h1>{TITLES[n]}</h1></header><section>{_text(n, 5)}</section></article>"
    f"<aside class='sidebar'><h2>Most read</h2>{MENU}<p>{ADVERT}</p></aside></main>"
    f"<section id='comments'><h2>Comments</h2><div class='comment'>{COMMENT}</div><article class='comment'>{COMMENT}"
    f"</article>{FORM}</section><footer><p>All rights reserved.</p>{MENU}</footer></body></html>",
    f"<html><body><div id='header'><div class='logo'>Valley Post</div><div class='menu'>{MENU}</div></div>"
    f"<div class='cookie notice'><p>We use cookies. By staying here you agree to that.</p><button>Agree</button></div>"
    f"<div id='content' class='post' data-main><h1>{TITLES[n]}</h1><div class='entry text'>{_text(n, 7)}</div>"
    f"<div class='advert banner' data-rest><p>{ADVERT}</p></div><p>{SENTENCES[n]}</p>"
    f"<div class='share social' data-rest>{MENU}</div></div>"
    f"<div class='sidebar related'><h3>Related</h3>{MENU}<p>{ADVERT}</p></div>"
    f"<div class='comments'><div class='comment reply'>{COMMENT}</div>{COMMENT}</div>"
    f"<div id='footer'><p>Imprint and contact</p>{MENU}</div></body></html>",
    f"<html><body><div>{MENU}</div><div data-main><h1>{TITLES[n]}</h1>{_text(n, 6)}</div><div><p>Contact</p>{MENU}"
    f"</div></body></html>",
    f"<html><body><main data-main><h1>{TITLES[n]}</h1><table><tr><td>Length</td><td>40 m</td></tr></table>"
    f"<figure><figcaption>The bridge in May</figcaption></figure>{_text(n, 4)}<aside class='newsletter' data-rest>"
    f"{FORM}</aside><div class='breadcrumb' data-rest>{MENU}</div><section class='comments' data-rest><h3>Comments</h3>"
    f"{COMMENT}<p>Nice.</p></section></main><footer>{MENU}</footer></body></html>",
))
