"""Synthetic page layouts with labelled main text, used to train the extractor to generalize beyond a single crawl.

Apart from opening phrases, the extractor uses text structure rather than content, so main text is written with one
placeholder letter and everything else with another. As on real sites, class and id names can be misleading: typical
boilerplate terms also appear on the article as state or topic names, and boilerplate is often unnamed.
"""

import re
from collections.abc import Callable, Sequence
from random import Random
from string import ascii_lowercase

from tallywright.llm import page_names as roles
from tallywright.llm.page_names import get_text_prefix_name

MAIN_LETTER, OTHER_LETTER = "μ", "χ"
STYLES = ("elements", "names", "plain")

# Words commonly used in the class, id and role attributes of each type of page component.
NAMES_BY_ROLE = {
    roles.ARTICLE: "article article body content content entry main post post prose story text",
    roles.MENU: "breadcrumb breadcrumbs links menu menu nav nav navbar navigation pager pagination toolbar",
    roles.HEADER: "banner branding head header header logo masthead topbar",
    roles.FOOTER: "colophon contentinfo copyright foot footer footer legal",
    roles.SIDEBAR: "aside complementary popular rail recommended related side sidebar sidebar teaser trending widget",
    roles.ADVERT: "ad ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    roles.NOTICE: "alert consent cookie cookies dialog disclaimer gdpr modal newsletter notice overlay popup subscribe",
    roles.TOOLS: "feedback login search share sharing signup social tags",
    roles.THREAD: "comment comment comments comments discussion disqus replies reply respond responses thread",
}
PREFIXES = "bottom global inline js left main page post primary reader right site top user".split()
SUFFIXES = "area bar block body box container content inner item list panel section slot text unit wrap wrapper".split()
# Names that carry no role information, and templates for names that describe a state or a topic.
NEUTRAL_NAMES = """
    active area block box card clearfix col container flex grid inner item js left list page panel primary right row
    section site top wide wrap wrapper
""".split()
STATE_CLASS_TEMPLATES = "has-{} no-{} with-{} without-{} tag-{} category-{} {}-open {}-closed {}-enabled {}-free {}-active".split()
PARAGRAPH_NAMES = "dropcap intro lead locked members-only note para paragraph paywall premium subscriber-only".split()
# Boilerplate names that are also common words, so they can appear in section ids derived from headings.
TOPICS = """
    advertising alert consent cookie cookies copyright dialog discussion feedback header legal links login menu modal
    navigation popular rail recommended related responses search share sharing side social tags thread
""".split()
# Typical opening phrases of boilerplate, in English, German, French and Spanish.
OPENING_PHRASES = {
    roles.THREAD: """3 comments, Comments, 1 comment, Reader comments, User comments, Replies, 2 responses,
        Leave a reply, Leave a comment, Join the discussion, Kommentare, Leserkommentare, Commentaires, Comentarios""",
    roles.SIDEBAR: """Related articles, Related posts, Related stories, Most read, Read next, You may also like,
        More stories, Ähnliche Artikel, Articles similaires, Artículos relacionados""",
    roles.ADVERT: """Advertisement, Advertisement, Ad, Advert, Sponsored, Sponsored content, Sponsored links,
        Story continues below, Anzeige, Werbung, Publicité, Publicidad""",
    roles.NOTICE: """We use cookies, This site uses, This website uses, Subscribe to our, Sign up for,
        Wir verwenden Cookies, Ce site utilise, Este sitio utiliza""",
    roles.TOOLS: "Share, Share this, Share this article, Follow us, Back to top, Teilen, Partager, Compartir",
    roles.FOOTER: "©, ©, All rights reserved, Alle Rechte vorbehalten, Tous droits réservés, Todos los derechos",
}
_PARAGRAPH_PATTERN = re.compile(f"^<p>({MAIN_LETTER}.*)</p>$")


def generate_labelled_layouts(count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    style_sets = [
        *([style] for style in STYLES),
        STYLES[:2],
        STYLES[:2],
        STYLES,
        STYLES,
    ]
    return [_Layout(rng, rng.choice(style_sets)).page() for _ in range(count)]


def generate_labelled_names(count: int, seed: int = 0) -> list[tuple[str, int]]:
    """Generate ``(name, role)`` training examples for the kinds of names used in the layouts."""
    generator = _NameGenerator(Random(seed))
    examples = []
    for role in generator.random.choices(list(NAMES_BY_ROLE), k=count):
        make_negative = generator.random.choice(
            (generator.neutral, generator.state, generator.topic, generator.paragraph)
        )
        examples += [(generator.telling(role), role), (make_negative(), roles.NO_ROLE)]
        if role in OPENING_PHRASES:
            examples += [
                (get_text_prefix_name(generator.opening(role)), role),
                (get_text_prefix_name(generator.invented()), roles.NO_ROLE),
            ]
    return examples


class _NameGenerator:
    def __init__(self, rng: Random):
        self.random = rng

    def telling(self, role: int) -> str:
        words = [self.random.choice(NAMES_BY_ROLE[role].split())]
        if self.chance(0.3):
            affixes = NAMES_BY_ROLE[role].split() if role == roles.ARTICLE else PREFIXES
            words.insert(
                0, self.invented() if self.chance(0.25) else self.random.choice(affixes)
            )
        if self.chance(0.4):
            affixes = NAMES_BY_ROLE[role].split() if self.chance(0.25) else SUFFIXES
            words.append(
                self.invented() if self.chance(0.2) else self.random.choice(affixes)
            )
        return "-".join(words)

    def neutral(self) -> str:
        words = self.random.choices(
            [*NEUTRAL_NAMES, *[self.invented()] * 8], k=1 + self.chance(0.35)
        )
        return "-".join(words)

    def state(self) -> str:
        return self.random.choice(STATE_CLASS_TEMPLATES).format(
            self.random.choice(self.random.choice([*NAMES_BY_ROLE.values()]).split())
        )

    def topic(self) -> str:
        words = [
            self.random.choice(TOPICS),
            *(self.invented() for _ in range(self.random.choice((1, 1, 2)))),
        ]
        return "-".join(self.random.sample(words, len(words)))

    def paragraph(self) -> str:
        return self.random.choice(PARAGRAPH_NAMES)

    def opening(self, role: int) -> str:
        return self.random.choice(OPENING_PHRASES[role].split(",")).strip()

    def invented(self) -> str:
        return "".join(self.random.choices(ascii_lowercase, k=7))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability


class _Layout(_NameGenerator):
    """Page generator for one site's markup style: HTML5 elements, semantic names, plain markup, or a mix of these."""

    def __init__(self, rng: Random, styles: Sequence[str]):
        super().__init__(rng)
        self.styles = styles

    def page(self) -> str:
        if self.chance(0.02):
            return self.words(MAIN_LETTER, 1, 80)
        if self.chance(0.08):
            text = self.maybe(0.6, self.headline) + self.body(self.style())
            return (
                self.maybe(0.5, self.menu)
                + text
                + self.maybe(0.3, self.menu)
                + self.maybe(0.3, self.marked.footer)
            )
        article = self.maybe(0.96, self.article)
        if article.startswith("<article") and "<h1>" in article:
            article += self.maybe(0.25, self.teasers) + self.maybe(
                0.15, self.nested_comments
            )
        article += self.maybe(0.45, self.comments)
        columns = [article, self.maybe(0.6, self.sidebar), self.maybe(0.1, self.advert)]
        self.random.shuffle(columns)
        templates = ["{}{}{}"] * 4 + [
            "<main>{}{}{}</main>",
            "<table><tr><td>{}<td>{}<td>{}</table>",
        ]
        templates.append(
            f'<div id="{self.random.choice(("main", "content", "page-body"))}">{{}}{{}}{{}}</div>'
        )
        if "<h1>" in article:
            templates.append(
                f'<div class="content-{self.telling(roles.SIDEBAR)}">{{}}{{}}{{}}</div>'
            )
        before = [
            (0.3, self.notice),
            (0.5, self.header),
            (0.7, self.menu),
            (0.3, self.advert),
            (0.1, self.tools),
        ]
        after = [
            (0.1, self.comments),
            (0.2, self.form),
            (0.8, self.footer),
            (0.2, self.notice),
        ]
        before, after = (
            "".join(self.maybe(*part) for part in parts) for parts in (before, after)
        )
        body = (
            before
            + self.wrapped(self.random.choice(templates).format(*columns))
            + after
        )
        if self.chance(0.1):
            misleading_wrapper = f'<div class="{self.telling(self.random.choice((roles.SIDEBAR, roles.MENU)))}">{{}}</div>'
            return self.random.choice(("<form>{}</form>", misleading_wrapper)).format(
                body
            )
        return self.wrapped(body)

    def article(self) -> str:
        style = self.style()
        headline = self.maybe(0.8, self.headline)
        text = self.body(style)
        if headline and style != "plain" and self.chance(0.25):
            headline = self.article_header(
                style, headline + self.maybe(0.5, lambda: self.aside_text(style, 4))
            )
        elif self.chance(0.4):
            text, headline = headline + text, ""
        text = self.wrapped(text) if self.chance(0.5) else text
        if style != "plain" and self.chance(0.2):
            text = self.part("names", "div", roles.ARTICLE, text)
        trailer = [
            (0.1, self.marked.tools),
            (0.1, self.marked.footer),
            (0.15, self.marked.comments),
        ]
        trailer = "".join(
            self.maybe(*part)
            for part in [*trailer, (0.2 * (style == "elements"), self.nested_comments)]
        )
        byline = self.maybe(
            0.08,
            lambda: self.article_header(
                self.marked.style(), self.aside_text("plain", 10)
            ),
        )
        content = byline + headline + text + trailer
        return self.part(
            style, "article", roles.ARTICLE, content, self.maybe(0.3, self.states)
        )

    def article_header(self, style: str, content: str) -> str:
        name = self.random.choice(("article", "entry", "post", "story"))
        return (
            f"<header>{content}</header>"
            if style == "elements"
            else f'<div class="{name}-header">{content}</div>'
        )

    def headline(self) -> str:
        class_attr = (
            f'class="{self.random.choice(("article", "entry", "post", "story"))}-title"'
        )
        (start_tag,) = self.random.choices(
            ("h1", "h2", f"h1 {class_attr}", f"div {class_attr}"), (13, 4, 2, 1)
        )
        return f"<{start_tag}>{self.words(MAIN_LETTER, 1, 14)}</{start_tag.split()[0]}>"

    def body(self, style: str) -> str:
        max_words = self.random.choice((30, 80, 250))
        marked = self.marked
        blocks = [self.prose(max_words) for _ in range(self.size(1, 16))]
        # Without markup, very short articles and long inline boilerplate cannot be told apart from their surroundings.
        if style == "plain":
            blocks += [f"<p>{self.words(MAIN_LETTER, 20, 200)}</p>" for _ in range(2)]
        if self.chance(0.08):
            blocks = [self.words(MAIN_LETTER, 60, 800)]
        boilerplate = (
            marked.advert,
            marked.advert,
            marked.notice,
            marked.sidebar,
            marked.tools,
            marked.form,
        )
        blocks += filter(
            None,
            (
                self.maybe(0.1, factory)
                for factory in (*boilerplate, self.hidden, self.menu, self.label)
            ),
        )
        self.random.shuffle(blocks)

        start = self.random.randrange(min(len(blocks), 3))
        if self.chance(0.3):
            name = self.random.choice(
                (self.paragraph, self.paragraph, self.state, self.neutral)
            )()
            tag = "div" if style != "plain" and self.chance(0.4) else "p"
            blocks[start:] = [
                _PARAGRAPH_PATTERN.sub(rf'<{tag} class="{name}">\1</{tag}>', block)
                for block in blocks[start:]
            ]
        if self.chance(0.12 if style == "plain" else 0.45):
            size, rest = self.size(1, 6), blocks[start:]
            blocks[start:] = [
                self.section("".join(rest[i : i + size]))
                for i in range(0, len(rest), size)
            ]
        return self.maybe(
            0.04, lambda: f"<p>{self.opening(roles.THREAD)}</p>"
        ) + "".join(blocks)

    def section(self, content: str) -> str:
        if MAIN_LETTER not in content or self.chance(0.2):
            return content
        tag = self.random.choice(("section", "div"))
        heading = f"<h2>{self.words(MAIN_LETTER, 1, 6)}</h2>"
        classes = self.neutral(), self.paragraph(), self.telling(roles.ARTICLE), ""
        attrs = [f' id="{self.topic()}"'] * 3 + [f' class="{name}"' for name in classes]
        if self.chance(0.5):
            return f"<{tag}{self.random.choice(attrs)}>{content}</{tag}>"
        return f"<{tag}{self.random.choice([*attrs, f' class={self.topic()}'])}>{heading}{content}</{tag}>"

    def prose(self, max_words: int) -> str:
        def text(max_len: int, min_len: int = 1) -> str:
            return self.words(MAIN_LETTER, min_len, max_len)

        def table_row() -> str:
            return f"<tr><td>{text(4)}<td class={self.topic()}>{text(9)}"

        factory_weights = {
            lambda: f"<p>{text(max_words)}</p>": 5,
            lambda: f"<p>{text(max_words, 12)}</p>": 10,
            lambda: f"<p>{text(60)} <a>{text(6)}</a> {text(60)}</p>": 3,
            lambda: f"<p>{self.opening(self.random.choice((roles.FOOTER, roles.NOTICE)))}. {text(40)}</p>": 0.6,
            lambda: f"<h2>{text(8)}</h2>": 1,
            lambda: f'<h3 id="{self.topic()}">{text(8)}</h3>': 0.4,
            lambda: f"<ul>{self.some(lambda: f'<li>{text(25)}', 1, 5)}</ul>": 1,
            lambda: f"<ol>{self.some(lambda: f'<li><a>{text(4)}</a> {text(25, 5)}', 1, 4)}</ol>": 0.3,
            lambda: f"<blockquote><p>{text(60)}</p></blockquote>": 1,
            lambda: f"<figure><img><figcaption>{text(20)}</figcaption></figure>": 0.5,
            lambda: f"<div>{text(max_words, 3)}</div>": 1,
            lambda: f" {text(max_words)} ": 1,
            lambda: f"<table>{self.some(table_row, 1, 3)}</table>": 0.5,
            lambda: f"<p><span class={self.topic()}>{text(20)}</span></p>": 0.2,
            lambda: f"<p><a>{text(10)}</a></p>": 0.4,
        }
        return self.random.choices(
            list(factory_weights), list(factory_weights.values())
        )[0]()

    def menu(self) -> str:
        return self.part(self.style(), "nav", roles.MENU, self.links())

    def links(self) -> str:
        templates = (
            ("<li><a>{}</a></li>", "<ul>{}</ul>"),
            ("<a>{}</a> | ", "{}"),
            ("<a>{}</a> ", "{}"),
        )
        item, wrapper = self.random.choice(templates)
        max_words = self.random.choice((1, 3, 10))
        return wrapper.format(
            self.some(lambda: item.format(self.words(OTHER_LETTER, 1, max_words)), 2, 8)
        )

    def header(self) -> str:
        tag = self.random.choice(("h1", "div", "p"))
        style = self.style()
        content = f"<{tag}>{self.words(OTHER_LETTER, 1, 8)}</{tag}>"
        content += self.maybe(0.2, lambda: self.aside_text(style, 10))
        return self.part(
            style, "header", roles.HEADER, content + self.maybe(0.4, self.menu)
        )

    def footer(self) -> str:
        style = self.style()
        content = self.aside_text(style, 25, roles.FOOTER) + self.maybe(0.3, self.menu)
        return self.part(style, "footer", roles.FOOTER, content)

    def sidebar(self) -> str:
        style = self.style()
        heading = self.maybe(
            0.6, lambda: self.heading(roles.SIDEBAR if self.chance(0.3) else None)
        )
        entries = self.maybe(0.7, lambda: self.aside_text(style, 30)) + self.maybe(
            0.7, self.links
        )
        content = heading + (entries or self.links())
        if style != "plain" and self.chance(0.2):
            content += self.part(
                style, "article", roles.ARTICLE, self.aside_text(style, 20)
            )
        return self.part(style, "aside", roles.SIDEBAR, content)

    def comments(self) -> str:
        style = self.style()
        has_caption = self.chance(0.4)
        templates = ["<div><div><a>{}</a></div>{}</div>", "<div><b>{}</b> {}</div>"]
        templates.append("<div><h4>{}</h4>{}<a>Reply</a></div>")
        if style != "plain" or has_caption:
            templates += [
                "<article>{} {}</article>",
                "<li>{} {}</li>",
                "<p>{1}</p>",
                "<div>{1}</div>",
            ]
        named_template = f'<div class="{self.telling(roles.THREAD)}">{self.random.choice(("{1}", "<b>{}</b>{}"))}</div>'
        template = (
            named_template
            if style != "plain" and self.chance(0.35)
            else self.random.choice(templates)
        )
        max_words = 70 if style == "plain" and not has_caption else 250

        def render_comment() -> str:
            text = self.words(OTHER_LETTER, 3, max_words)
            return template.format(
                self.words(OTHER_LETTER, 1, 3),
                f"<p>{text}</p>" if use_paragraphs else text,
            )

        use_paragraphs = self.chance(0.6) and "<p>" not in template
        thread = self.some(render_comment, 1, 10)
        if has_caption:
            thread = self.heading(roles.THREAD) + thread
            style = self.random.choice((style, "plain"))
            return (
                thread
                if self.chance(0.15)
                else self.part(style, "", roles.THREAD, thread)
            )
        if template == named_template and self.chance(0.5):
            return self.wrapped(thread)
        return self.part(
            style,
            "",
            roles.THREAD,
            self.maybe(0.3, self.heading) + thread + self.maybe(0.2, self.form),
        )

    def nested_comments(self) -> str:
        """Render comments as unnamed ``<article>`` elements in or after the article, as the HTML standard suggests."""
        templates = (
            "{1}",
            "{1}",
            "<footer>{}</footer>{}",
            "<header>{}</header>{}",
            "<h4>{}</h4>{}",
        )
        template = self.random.choice(
            ("<article>{}</article>", "<section><article>{}</article></section>")
        )
        template = template.format(self.random.choice(templates))
        thread = self.some(
            lambda: template.format(
                self.words(OTHER_LETTER, 1, 4), self.aside_text("elements", 30)
            ),
            1,
            6,
        )
        return self.random.choice(("{1}", "<section>{}{}</section>")).format(
            self.maybe(0.3, self.heading), thread
        )

    def teasers(self) -> str:
        def render_teaser() -> str:
            title = self.words(OTHER_LETTER, 2, 10)
            excerpt = self.aside_text("plain", 50)
            return f"<article><h3><a>{title}</a></h3>{excerpt}</article>"

        return self.wrapped(self.some(render_teaser, 1, 5))

    def notice(self) -> str:
        style = self.style()
        content = self.aside_text(style, 30, roles.NOTICE) + self.maybe(
            0.4, self.button
        )
        return self.part(
            style,
            self.random.choice(("aside", "dialog", "", "")),
            roles.NOTICE,
            content,
        )

    def advert(self) -> str:
        style = self.style()
        content = (
            f"<a>{self.words(OTHER_LETTER, 2, 15)}</a>"
            if self.chance(0.25)
            else self.aside_text(style, 20)
        )
        element = self.random.choice(("aside", "", ""))
        return self.part(
            style, element, roles.ADVERT, self.maybe(0.15, self.label) + content
        )

    def tools(self) -> str:
        content = self.random.choice(
            (self.links, self.links, self.form, lambda: self.words(OTHER_LETTER, 1, 12))
        )()
        return self.part(self.style(), "", roles.TOOLS, content)

    def label(self) -> str:
        tag = self.random.choice(("div", "div", "p"))
        return f"<{tag}>{self.opening(roles.ADVERT if self.chance(0.75) else roles.TOOLS)}</{tag}>"

    def form(self) -> str:
        return f"<form>{self.aside_text('elements', 10)}<input>{self.maybe(0.7, self.button)}</form>"

    def button(self) -> str:
        return f"<button>{self.words(OTHER_LETTER, 1, 3)}</button>"

    def hidden(self) -> str:
        return f"<div hidden>{self.words(OTHER_LETTER, 1, 80)}</div>"

    def heading(self, role: int | None = None) -> str:
        return f"<h3>{self.words(OTHER_LETTER, 1, 4) if role is None else self.opening(role)}</h3>"

    def aside_text(
        self, style: str, base_max_words: int, role: int | None = None
    ) -> str:
        text = self.words(
            OTHER_LETTER, 2, base_max_words * (1 if style == "plain" else 8)
        )
        text = (
            f"{self.opening(role)} {text}"
            if role is not None and self.chance(0.4)
            else text
        )
        return f"<p>{text}</p>" if self.chance(0.5) else text

    @property
    def marked(self) -> "_Layout":
        return _Layout(self.random, STYLES[:2])

    def style(self) -> str:
        return self.random.choice(self.styles)

    def states(self) -> str:
        return " ".join(
            self.random.choice((self.state, self.state, self.topic))()
            for _ in range(self.size(1, 3))
        )

    def part(
        self, style: str, element: str, role: int, content: str, extra_classes: str = ""
    ) -> str:
        """Wrap content in its semantic element if the style uses one, else in a generic tag with an optional class."""
        use_element = style == "elements" and element
        is_phrase = "<" not in content and role not in (roles.ARTICLE, roles.THREAD)
        tags = ["div"] * 6 + ["section", "td"] + ["p", "span"] * is_phrase
        tag = (
            element
            if use_element
            else "div" if style == "plain" else self.random.choice(tags)
        )
        use_role_class = self.chance(0.3) if use_element else style != "plain"
        classes = f"{self.telling(role) if use_role_class else ''} {extra_classes} {self.maybe(0.2, self.neutral)}".strip()
        html = (
            f'<{tag} class="{classes}">{content}</{tag}>'
            if classes
            else f"<{tag}>{content}</{tag}>"
        )
        if tag == "td":
            return f"<table><tr>{html}</table>"
        return f"<div>{html}</div>" if tag == "span" or self.chance(0.05) else html

    def wrapped(self, content: str) -> str:
        for _ in range(self.random.choice((0, 0, 1, 2))):
            content = f'<div class="{self.maybe(0.5, self.neutral)} {self.maybe(0.15, self.state)}">{content}</div>'
        return content

    def words(self, letter: str, min_words: int, max_words: int) -> str:
        vocabulary = [letter * length for length in range(1, 10)] + [
            letter * 4 + "."
        ] * self.random.randrange(3)
        return " ".join(
            self.random.choices(vocabulary, k=self.size(min_words, max_words))
        )

    def some(self, factory: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(factory() for _ in range(self.size(min_count, max_count)))

    def maybe(self, probability: float, factory: Callable[[], str]) -> str:
        return factory() if self.chance(probability) else ""

    def size(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self.random.random())
