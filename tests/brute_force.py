"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict


def build_adjacency(edges) -> dict[str, set[str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return dict(neighbours)


def reciprocal_edges(edges) -> set[tuple[str, str]]:
    return set(edges) & {(b, a) for a, b in edges}


def connected_components(edges) -> dict[str, str]:
    neighbours, labels = build_adjacency(edges), {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


def components_with_sizes(edges) -> list[tuple]:
    labels = connected_components(edges)
    sizes = Counter(labels.values())
    return [(node, component, sizes[component]) for node, component in labels.items()]


def components_with_degrees(edges) -> list[tuple]:
    neighbours = build_adjacency(edges)
    core_edges = [
        (a, b) for a, b in edges if len(neighbours[a]) > 1 and len(neighbours[b]) > 1
    ]
    if len(core_edges) < len(edges):
        return components_with_degrees(core_edges)
    return [
        (node, len(neighbours[node]), component)
        for node, component in connected_components(edges).items()
    ]


def page_rank(edges, n_iterations=20, damping=0.85) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(n_iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_degree[node])
        contribs = Counter()
        for src, dst in edges:
            contribs[dst] += ranks[src] / out_degree[src]
        ranks = {
            node: (1 - damping) / len(nodes)
            + damping * (contribs[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return ranks


def most_common_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def _propagate_labels(labels: dict, edges, choose_label) -> dict:
    for step in range(1, len(edges) + 1):
        frontier = defaultdict(list)
        for src, dst in set(edges):
            if src not in labels and dst in labels:
                frontier[src].append(dst)
        if not frontier:
            break
        labels |= {
            node: (choose_label(neighbours, labels), step)
            for node, neighbours in frontier.items()
        }
    return labels


def hop_distances(edges) -> list[tuple]:
    seeds = (
        {most_common_value(dst for _, dst in set(edges)): (None, 0)} if edges else {}
    )
    return [
        (node, hops, via)
        for node, (via, hops) in _propagate_labels(
            seeds, edges, lambda neighbours, _: min(neighbours)
        ).items()
    ]


def infer_countries(author_countries, mentions) -> list[tuple]:
    by_author = defaultdict(list)
    for author, country in author_countries:
        by_author[author].append(country)
    seeds = {
        author: (most_common_value(countries), 0)
        for author, countries in by_author.items()
    }
    edges = [*mentions, *((b, a) for a, b in mentions)]
    labels = _propagate_labels(
        seeds,
        edges,
        lambda neighbours, labels: most_common_value(
            labels[node][0] for node in neighbours
        ),
    )
    return [(node, *assignment) for node, assignment in labels.items()]


def modularity(
    weights: dict[tuple[str, str], int], communities: dict[str, str]
) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[communities[node]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if communities[a] == communities[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_communities(weights: dict[tuple[str, str], int]) -> dict[str, str]:
    """Repeatedly merge the two communities with the largest positive modularity gain."""
    total_weight = sum(weights.values())
    communities = {node: node for edge in weights for node in edge}
    while True:
        volumes, pair_weights = Counter(), Counter()
        for edge, weight in weights.items():
            a, b = sorted(communities[node] for node in edge)
            volumes[a] += weight
            volumes[b] += weight
            pair_weights[a, b] += weight
        losses = (
            (volumes[a] * volumes[b] - 2 * total_weight * weight, a, b)
            for (a, b), weight in pair_weights.items()
            if a != b
        )
        loss, a, b = min(losses, default=(0, None, None))
        if loss >= 0:
            return communities
        communities = {
            node: a if label == b else label for node, label in communities.items()
        }
