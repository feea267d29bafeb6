"""Hand-written site templates held out from the extractor's training data. All sites and text are synthetic.

Uppercase placeholders are main content: ``$T`` a title, ``$P`` a paragraph, ``$S`` a few words. Lowercase placeholders
are boilerplate: ``$w`` a few words, ``$x`` a sentence, ``$c`` a paragraph, ``$m`` menu items.
"""

import re
from random import Random

from tests.llm.corpora import prose

WORD_COUNT_RANGES = {
    "T": (2, 10),
    "P": (8, 200),
    "S": (1, 5),
    "w": (1, 3),
    "x": (5, 20),
    "c": (10, 160),
}

SITE_TEMPLATES = {
    "newspaper": """<div class="gdpr-consent"><p>$c</p><button>OK</button></div><header class="c-masthead"><nav>$m</nav>
        </header><main><article class="c-story c-story--has-ads"><h1 class="c-story__headline">$T</h1>
        <div class="c-story__body"><p>$P</p><div class="c-ad c-ad--mpu"><span>Advertisement</span></div><p>$P</p>
        <aside class="c-related"><h3>$w</h3><ul>$m</ul></aside><p>$P</p></div></article>
        <section class="c-most-popular"><h2>Most read</h2><ol>$m</ol></section></main><footer><p>$x</p></footer>""",
    "documentation": """<div class="docs-topbar">$m</div><div class="docs-layout"><nav class="toc">$m</nav>
        <div class="docs-content" role="main"><h1>$T</h1><p>$P</p><section id="full-text-search"><h2>$T</h2><p>$P</p>
        <pre><code><span class="comment">$S</span></code></pre></section><section id="session-cookies"><h2>$T</h2>
        <p>$P</p></section><div class="feedback"><p>$x</p><button>Yes</button></div></div></div>""",
    "encyclopedia": """<div id="head">$m</div><div id="content"><h1 id="firstHeading">$T</h1><div id="bodyContent">
        <p>$S <a>$S</a> $P</p><h2><span class="headline" id="Social_life">$T</span></h2><p>$P <a>$S</a></p>
        <ul><li>$S</li><li>$P</li></ul></div></div><div id="panel"><ul>$m</ul></div><div id="footer">$c</div>""",
    "recipe blog": """<div class="site-branding"><h1>$w</h1><p>$x</p></div><div class="top-menu">$m</div>
        <div class="hentry post category-cookies"><h2 class="post-title">$T</h2><div class="post-body"><p>$P</p>
        <ul class="ingredients"><li>$S</li><li>$S</li></ul><p>$P</p></div><div class="post-share-buttons">$m</div></div>
        <div id="comments"><h4>2 comments:</h4><dl><dt>$w</dt><dd>$c</dd><dt>$w</dt><dd>$c</dd></dl></div>""",
    "utility classes": """<header class="sticky top-0 z-10"><a>$w</a></header><div class="mx-auto max-w-2xl px-4">
        <article class="prose lg:prose-xl"><h1 class="text-3xl font-bold">$T</h1><p class="mt-2">$P</p>
        <p class="mt-2">$P</p></article><div class="mt-8 border-t"><h2>Comments</h2><p class="text-sm">$c</p></div>
        </div><footer class="text-center">$x</footer>""",
    "generated names": """<div id="root"><div class="css-1x9k"><div class="css-q7">$m</div></div><div class="css-8h2">
        <div class="css-77a"><h1 class="css-0p">$T</h1><p class="css-k1">$P</p><p class="css-k1">$P</p>
        <p class="css-k1">$P</p></div></div><div class="css-zz"><a>$w</a> <a>$w</a></div></div>""",
    "old portal": """<center><table><tr><td class="banner">$x</td></tr></table><table><tr><td class="leftnav">$m</td>
        <td class="maintext"><font size=5><b>$T</b></font><p>$P<p>$P<td class="sponsors">$c</table>
        <p class="copyright">$x</center>""",
    "web form": """<form id="aspnetForm"><div id="ctl00_Header">$x</div><div id="ctl00_MainMenu"><ul>$m</ul></div>
        <div id="ctl00_MainContent"><h1>$T</h1><span id="ctl00_Body"><p>$P</p><p>$P</p></span></div>
        <div id="ctl00_Footer">$x</div></form>""",
    "standard's example": """<nav>$m</nav><article itemscope><header><h2>$T</h2><p><time>$w</time></p></header><p>$P</p>
        <p>$P</p><section><h3>$w</h3><article id="c1"><footer><p>$w</p></footer><p>$c</p></article><article id="c2">
        <footer><p>$w</p></footer><p>$c</p></article></section></article><footer>$x</footer>""",
    "magazine": """<div class="navbar">$m</div><div class="alert alert-info">$x</div><div class="article-wrap">
        <h1>$T</h1><p class="standfirst">$P</p><figure><img><figcaption>$S</figcaption></figure>
        <div class="paywall"><p>$P</p><blockquote><p>$P</p></blockquote><p>$P</p></div>
        <div class="newsletter-signup"><h3>$w</h3><p>$x</p><form><input></form></div></div>
        <div class="recommended-stories"><div><a>$x</a><p>$x</p></div><div><a>$x</a><p>$x</p></div></div>""",
    "custom elements": """<site-header><a>$w</a> $x</site-header><cookie-notice><p>$c</p></cookie-notice><main>
        <h1>$T</h1><p>$P</p><ad-slot><div>$x</div></ad-slot><p>$P</p></main>
        <comment-list><p>$c</p><p>$c</p></comment-list><site-footer>$x</site-footer>""",
    "long thread": """<div id="menu">$m</div><div id="main"><div class="entry"><h2>$T</h2><p>$P</p></div>
        <ul class="replies"><li><b>$w</b><p>$c</p><ul><li><b>$w</b><p>$c</p></li></ul></li><li><b>$w</b><p>$c</p>
        <p>$c</p></li><li><b>$w</b><p>$c</p></li></ul></div><div id="sidebar"><p>$c</p></div>""",
}


def render_page(site: str, random: Random) -> tuple[str, str]:
    """Fill a site template with random-length text and return the HTML and its main content."""
    main_content = []

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "m":
            return "".join(
                f"<li><a href=/>{prose(random, 1)[:-1]}</a></li>"
                for _ in range(random.randint(3, 8))
            )
        min_words, max_words = WORD_COUNT_RANGES[placeholder[1]]
        text = prose(
            random, round(min_words * (max_words / min_words) ** random.random())
        )
        text = text.removesuffix(".") if placeholder[1] in "Tw" else text
        if placeholder[1].isupper():
            main_content.append(text)
        return text

    return re.sub(r"\$(\w)", fill_placeholder, SITE_TEMPLATES[site]), " ".join(
        main_content
    )
