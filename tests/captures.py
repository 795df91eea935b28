"""Synthetic API responses and HTML pages in each service's format."""

import json


def reddit_response(*items):
    return json.dumps({"data": {"children": [{"data": item} for item in items]}})


def bluesky_response(*items):
    return json.dumps({"posts": list(items)})


def x_card(number, text="oi", likes="1"):
    return f"""
        <article data-testid="tweet">
          <div data-testid="User-Name"><div>Ana Exemplo</div><div>@ana_ex</div></div>
          <a href="/ana_ex/status/{number}"><time datetime="2026-04-01T12:00:00.000Z">1 h</time></a>
          <div data-testid="tweetText">{text}</div>
          <button data-testid="reply"><span>•</span><span data-testid="n">12</span></button>
          <button data-testid="retweet"></button>
          <button data-testid="like"><span data-testid="n">{likes}</span></button>
        </article>"""


def x_page(*post_ids):
    return f"<html><body>{''.join(map(x_card, post_ids))}</body></html>"
