"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict


def components(edges):
    """Return (scope, node, smallest node in its connected component) for the edges (scope, a, b)."""
    component_by_node = {}
    for scope, a, b in edges:
        if a != b:
            merged = component_by_node.get((scope, a), {a}) | component_by_node.get(
                (scope, b), {b}
            )
            component_by_node.update({(scope, node): merged for node in merged})
    return [(*node, min(component)) for node, component in component_by_node.items()]


def page_rank(edges, iterations):
    """Return (scope, node, in-degree, out-degree, rank) for the distinct edges (scope, src, dst)."""
    links = [((scope, src), (scope, dst)) for scope, src, dst in edges]
    out_degree = Counter(src for src, _ in links)
    in_degree = Counter(dst for _, dst in links)
    nodes = out_degree.keys() | in_degree.keys()
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contributions = defaultdict(float)
        for src, dst in links:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return [
        (*node, in_degree[node], out_degree[node], rank) for node, rank in ranks.items()
    ]


def greedy_cover(items, target_coverage):
    """Run greedy set cover on items that are sets of labels; return (step, label, gain, covered, total) per step."""
    selections, uncovered = [], list(items)
    while len(items) - len(uncovered) < target_coverage * len(items):
        gains = Counter(label for item in uncovered for label in item)
        label = min(gains, key=lambda label: (-gains[label], label))
        uncovered = [item for item in uncovered if label not in item]
        selections.append(
            (
                len(selections) + 1,
                label,
                gains[label],
                len(items) - len(uncovered),
                len(items),
            )
        )
    return selections


def simulate_scroll(cards, limit):
    """Simulate a browser scrolling through one search's (scroll_round, card_pos, post_id, ...) cards."""
    cards_by_post_id, idle_rounds, scroll_round = {}, 0, 0
    while idle_rounds < 5 and len(cards_by_post_id) < limit:
        previous_count = len(cards_by_post_id)
        for card in sorted(row for row in cards if row[0] == scroll_round):
            if len(cards_by_post_id) < limit:
                cards_by_post_id.setdefault(card[2], card)
        idle_rounds = 0 if len(cards_by_post_id) > previous_count else idle_rounds + 1
        scroll_round += 1
    return list(cards_by_post_id.values())


def latest_posts(rows):
    """Return the latest lake row for each (source, post_id)."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["collected_at"], row["extraction_name"], row["pos"])
    )
    return {(row["source"], row["post_id"]): row for row in sorted_rows}
