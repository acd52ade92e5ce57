"""Ten small pages written by hand in the manner of common sites, each with its article. All content is made up."""

_A = ["The old bridge was closed in spring after engineers found cracks in two of its piers.",
      "Repairs will take about a year, the council said, and cost more than the town collects in taxes.",
      "Until then, buses take the long way round, and many people simply walk across the ice in winter."]
_P = "".join(f"<p>{t}</p>" for t in _A)
_MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li><li><a href="/c">Contact</a></li></ul>'
_ALL = "\n".join(_A)

PAGES = {
    "encyclopedia": ('<body><div id="mw-head"><ul><li><a href="#">Read</a></li><li><a href="#">Edit</a></li></ul></div><div id="content" class="mw-body">'
                     f'<h1 id="firstHeading">Old bridge</h1><div id="bodyContent"><div id="mw-content-text"><div class="mw-parser-output">{_P}'
                     f'<h2>History</h2>{_P}</div></div></div></div><div id="footer"><p>Text is available under a free licence.</p></div></body>',
                     f"Old bridge\n{_ALL}\nHistory\n{_ALL}"),
    "plain blog": (f'<body><div class="wrap"><div class="top"><a href="/">Notes from the river</a></div><div class="col1"><h2>Old bridge</h2>{_P}</div>'
                   '<div class="foot">&copy; 2024 Notes</div></div></body>', f"Old bridge\n{_ALL}"),
    "one paragraph": (f'<body><nav>{_MENU}</nav><article><p>{_A[0]}</p></article><footer>&copy; The Courier</footer></body>', _A[0]),
    "newspaper": (f'<body><header class="masthead"><nav>{_MENU}</nav></header><main><article class="story"><h1>Old bridge closed</h1>{_P}</article></main>'
                  '<aside class="related"><h3>Related</h3><ul><li><a href="/1">Road works</a></li><li><a href="/2">New ferry</a></li></ul></aside>'
                  '<footer><p>All rights reserved.</p></footer></body>', f"Old bridge closed\n{_ALL}"),
    "comments": (f'<body><nav>{_MENU}</nav><div class="post"><h1>Old bridge</h1><div class="post-content">{_P}</div></div>'
                 '<div id="comments"><h3>2 comments</h3><div class="comment"><p>Great read, thank you.</p></div><div class="comment"><p>I used to cross it daily.</p></div></div>'
                 '<footer>&copy; River blog</footer></body>', f"Old bridge\n{_ALL}"),
    "no classes": (f'<body><div>{_MENU}</div><div><h1>Old bridge</h1>{_P}</div><div>&copy; 2023 Town council</div></body>', f"Old bridge\n{_ALL}"),
    "shop builder": (f'<body><div class="xq-hdr"><ul><li><a href="/">Start</a></li><li><a href="/k">Shop</a></li></ul></div><div class="xq-sec"><div class="xq-row">'
                     f'<div class="xq-txt"><h2>Old bridge</h2>{_P}</div></div></div><div class="xq-ftr"><a href="/i">Imprint</a> <a href="/p">Privacy</a></div></body>',
                     f"Old bridge\n{_ALL}"),
    "cookie notice": (f'<body><div class="cookie-banner"><p>We use cookies to improve this site.</p><button>Accept</button></div><nav>{_MENU}</nav>'
                      f'<main><h1>Old bridge</h1>{_P}</main><footer><p>Contact the editors</p></footer></body>', f"Old bridge\n{_ALL}"),
    "deep boxes": (f'<body><div id="page"><div id="inner"><nav>{_MENU}</nav><div class="row"><div class="column"><div class="box"><div class="text">{_P}</div></div></div></div>'
                   '</div><footer>Made in the valley</footer></div></body>', _ALL),
    "sidebar": (f'<body><header><nav>{_MENU}</nav></header><div id="main"><article><h1>Old bridge</h1>{_P}</article></div>'
                '<div class="sidebar"><h3>Newsletter</h3><p>Get our letter every week.</p><form><input><button>Join</button></form></div>'
                '<footer><p>&copy; 2022 The Courier</p></footer></body>', f"Old bridge\n{_ALL}"),
}
