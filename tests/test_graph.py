"""Tests for graph algorithms against brute-force, pairwise reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest

from grantloom import Warehouse
from grantloom.graph import distance, groups, influence
from grantloom.graph.components import connected_components
from grantloom.graph.network import Network
from grantloom.graph.overlap import partner_counts
from grantloom.plans import networks
from tests.support import (
    assert_same_rows,
    with_row_numbers,
    read_rows,
    collect_tuples,
    write_tables,
)


def write_teams(folder, teams, company_names=None):
    """Write a warehouse with one patent per team, linking members as both inventors and owners."""
    members = sorted({member for team in teams for member in team} - {"orphan", None})
    links = [
        (f"p{n}", member, member) for n, team in enumerate(teams) for member in team
    ]
    random.Random(0).shuffle(links)
    return write_tables(
        folder,
        inventors=[(member, None, None) for member in [*members, "idle"]],
        companies=[
            (member, (company_names or {}).get(member)) for member in [*members, "idle"]
        ],
        relationships=with_row_numbers(links + links[::5]),
    )


def random_teams(seed, num_members=90):
    """Generate small and large overlapping teams.

    Includes a hub, a partly duplicated team, an isolated node and invalid IDs.
    """
    rng = random.Random(seed)
    ids = [f"m{n}" for n in range(num_members)]
    teams = [
        rng.sample(ids, rng.choice([1, 1, 1, 1, 2, 2, 3]))
        for _ in range(num_members * 2)
    ]
    teams += [rng.sample(ids[:50], rng.randint(5, 12)) for _ in range(6)]
    teams += [teams[-1][:6], *(["m0", member] for member in ids[1:20])]
    teams += [["m1", "t1"], ["t1", "t2"], ["t2", "t3"]]
    return [
        *teams,
        ["x", "y"],
        ["y", "orphan", "", None],
        ["orphan", "", "m1"],
        ["loner"],
    ]


@pytest.fixture(scope="module")
def tangled(tmp_path_factory):
    names = {
        "m60": "Acme",
        "m70": "ACME",
        "idle": "acme",
        "x": "Acme ",
        "m80": "",
        "m81": "",
    }
    names |= {"m82": "Unknown", "m83": "UNKNOWN"}
    return write_teams(tmp_path_factory.mktemp("teams"), random_teams(1), names)


@pytest.fixture(scope="module")
def islands(tmp_path_factory):
    """Build many small, disconnected graphs so that a single wrong edge changes the result."""
    rng, teams = random.Random(4), []
    for subgraph in range(150):
        ids = [f"{subgraph}-{n}" for n in range(rng.randint(4, 10))]
        teams += [
            rng.sample(ids, rng.randint(2, len(ids))) for _ in range(rng.randint(1, 5))
        ]
        teams += [
            [member]
            for member in ids
            for _ in range(rng.choice([0, 5, 6, 7, 9, 10, 20]))
        ]
    return write_teams(tmp_path_factory.mktemp("islands"), teams)


def inventor_network(spark, location):
    return Network(
        *Warehouse(spark, location).tables("inventors", "relationships"), "inventor_id"
    )


def portfolios(location, table="inventors"):
    """Map each party in ``table`` to its set of patent IDs, omitting parties without patents."""
    valid_ids = {row[0] for row in read_rows(location, table)} - {""}
    patents_by_party = defaultdict(set)
    for _, patent, inventor, company in read_rows(location, "relationships"):
        party = inventor if table == "inventors" else company
        if party in valid_ids:
            patents_by_party[party].add(patent)
    return dict(patents_by_party)


def shared_patents(patents_by_party):
    """Build an adjacency map weighted by the number of patents each pair of parties shares."""
    teams = defaultdict(list)
    for party, patent_ids in patents_by_party.items():
        for patent in patent_ids:
            teams[patent].append(party)
    weights = {party: Counter() for party in patents_by_party}
    for team in teams.values():
        for src, dst in permutations(team, 2):
            weights[src][dst] += 1
    return weights


def distances(adjacency, source):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def components(adjacency):
    unvisited = set(adjacency)
    while unvisited:
        component = set(distances(adjacency, unvisited.pop()))
        unvisited -= component
        yield component


@pytest.mark.parametrize("tables", ["generated", "tangled", "empty"])
def test_inventor_networks_match_brute_force(spark, request, tables):
    location = request.getfixturevalue(tables)
    expected = []
    for component in components(shared_patents(portfolios(location))):
        min_id = min(component)
        expected += [(member, min_id, len(component)) for member in component]
    assert_same_rows(networks.inventor_networks(spark, location), expected)


def test_long_chain_is_one_connected_component(spark, tmp_path):
    location = write_teams(tmp_path, [[f"m{n}", f"m{n + 1}"] for n in range(999)])
    result = networks.inventor_networks(spark, location)
    assert collect_tuples(result, "network_id", "network_size") == [("m0", 1000)] * 1000


def test_contraction_alone_finds_all_components(spark):
    edges = spark.range(400).filter("id % 100 != 99").selectExpr("id", "id + 1")
    labels = dict(connected_components(edges).collect())
    assert sorted(labels) == list(range(400))
    assert all(label == labels[node // 100 * 100] for node, label in labels.items())
    assert all(label // 100 == node // 100 for node, label in labels.items())


def brute_force_influence(location):
    weights = shared_patents(portfolios(location))
    weighted_degree = {member: weights[member].total() for member in weights}
    scores = dict.fromkeys(weights, 1.0)
    for _ in range(20):
        scores = {
            member: 0.15
            + 0.85
            * sum(
                scores[src] * w / weighted_degree[src] for src, w in neighbours.items()
            )
            for member, neighbours in weights.items()
        }
    return [(member, len(weights[member]), score) for member, score in scores.items()]


@pytest.mark.parametrize("tables", ["generated", "empty"])
def test_influence_matches_brute_force_pagerank(spark, request, tables):
    location = request.getfixturevalue(tables)
    assert_same_rows(
        networks.inventor_influence(spark, location), brute_force_influence(location)
    )


def test_influence_matches_brute_force_with_small_blocks(spark, tangled):
    result = influence.inventor_influence(
        inventor_network(spark, tangled), block_seats=3
    )
    assert_same_rows(result, brute_force_influence(tangled))


def brute_force_distances(location):
    patents = portfolios(location)
    ranked_members = sorted(patents, key=lambda member: (-len(patents[member]), member))
    hops = (
        distances(shared_patents(patents), ranked_members[0]) if ranked_members else {}
    )
    return [(member, hops.get(member)) for member in patents]


@pytest.mark.parametrize("tables", ["generated", "empty"])
def test_distances_match_brute_force(spark, request, tables):
    location = request.getfixturevalue(tables)
    result = networks.collaboration_distance(spark, location)
    assert_same_rows(result, brute_force_distances(location))


def test_distances_match_brute_force_when_frontier_is_too_large_to_broadcast(
    spark, tangled
):
    result = distance.collaboration_distance(
        inventor_network(spark, tangled), broadcast_ids=0
    )
    assert_same_rows(result, brute_force_distances(tangled))


def test_distances_cover_every_node_in_long_chain(spark, tmp_path):
    location = write_teams(
        tmp_path, [["m0"], *([f"m{n}", f"m{n + 1}"] for n in range(5000))]
    )
    result = networks.collaboration_distance(spark, location)
    assert_same_rows(result, [(f"m{n}", n) for n in range(5001)])


def test_distances_are_exact_on_chains_and_cycles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(distance, "LEVELS_PER_TRIM", 2)
    rng = random.Random(6)
    teams = [["j0"]] * 20 + [
        ["j1", "j2", "j3"],
        ["r1", "r2"],
        ["r2", "r3"],
        ["r3", "r1"],
    ]
    for chain in range(16):
        inner_nodes = (f"c{chain}-{n}" for n in range(rng.choice([0, 1, 2, 3, 40])))
        path = [f"j{rng.randrange(8)}", *inner_nodes, f"j{rng.randrange(8)}"]
        teams += [
            list(pair) for pair in pairwise(path) for _ in range(rng.randint(1, 2))
        ]
    location = write_teams(tmp_path, teams)
    result = networks.collaboration_distance(spark, location)
    assert_same_rows(result, brute_force_distances(location))


def test_other_nodes_are_unreachable_from_isolated_source(spark, tmp_path):
    location = write_teams(tmp_path, [["a"], ["b", "c"]])
    result = networks.collaboration_distance(spark, location)
    assert_same_rows(result, [("a", 0), ("b", None), ("c", None)])


@pytest.mark.parametrize("crowd", [1, 3, 6, 100])
def test_partner_counts_are_exact_for_any_large_team_threshold(spark, islands, crowd):
    network = inventor_network(spark, islands)
    counts = network.members.join(partner_counts(network.seats, crowd), "member")
    adjacency = shared_patents(portfolios(islands))
    expected = [
        (member, len(neighbours))
        for member, neighbours in adjacency.items()
        if neighbours
    ]
    assert_same_rows(counts.select("inventor_id", "partners"), expected)


def test_partner_counts_handle_two_large_teams_without_enumerating_pairs(
    spark, tmp_path
):
    ids = [f"m{n}" for n in range(60_000)]
    location = write_teams(tmp_path, [ids[:40_000], ids[20_000:], ["m0", "m59999"]])
    counts = (
        partner_counts(inventor_network(spark, location).seats)
        .groupBy("partners")
        .count()
    )
    assert_same_rows(counts, [(39_999, 39_998), (40_000, 2), (59_999, 20_000)])


def brute_force_groups(location):
    names = {
        key: (name or "").lower()
        for key, name in read_rows(location, "companies")
        if key
    }
    patents = defaultdict(set, portfolios(location, "companies"))
    adjacency = {company: set() for company in names}
    for src, dst in combinations(names, 2):
        shared_count = len(patents[src] & patents[dst])
        has_high_overlap = shared_count >= 2 and 4 * shared_count >= min(
            len(patents[src]), len(patents[dst])
        )
        if has_high_overlap or names[src] == names[dst] not in ("", "unknown"):
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return [
        (
            company,
            min(group),
            len(group),
            len(set().union(*(patents[c] for c in group))),
        )
        for group in components(adjacency)
        for company in group
    ]


@pytest.mark.parametrize("tables", ["generated", "awkward", "tangled", "empty"])
def test_company_groups_match_brute_force(spark, request, tables):
    location = request.getfixturevalue(tables)
    assert_same_rows(
        networks.company_groups(spark, location), brute_force_groups(location)
    )


@pytest.mark.parametrize("crowd", [1, 3, 6])
def test_company_groups_are_exact_for_any_large_team_threshold(spark, islands, crowd):
    tables = Warehouse(spark, islands).tables("companies", "relationships")
    assert_same_rows(
        groups.company_groups(*tables, crowd=crowd), brute_force_groups(islands)
    )


def test_recovers_planted_communities_despite_hub_large_team_and_noise_edges(
    spark, tmp_path
):
    rng = random.Random(5)
    labs = [[f"lab{lab}-{n}" for n in range(6)] for lab in range(200)]
    teams = [rng.sample(lab, 4) for lab in labs for _ in range(10)]
    teams += [[lab[0], "hub"] for lab in labs] + [
        [a[1], b[2]] for a, b in zip(labs, labs[1:])
    ]
    location = write_teams(tmp_path, [*teams, sum(labs, []), ["loner"]])
    result = networks.research_communities(spark, location).collect()
    communities = defaultdict(set)
    for row in result:
        communities[row.community_id].add(row.inventor_id)
    without_hub = [
        sorted(group - {"hub"}) for group in communities.values() if group != {"hub"}
    ]
    assert sorted(without_hub) == sorted([*labs, ["loner"]])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("grantloom.operators.joins.BROADCAST_ROWS", 0)
        assert_same_rows(networks.research_communities(spark, location), result)


def assert_labels_converged(patents_by_member, labels):
    """Assert that no label outscores an inventor's current label.

    A tied vote on a patent counts only for the inventor's own label, if it is among those tied.
    """
    votes_by_patent = defaultdict(Counter)
    team_sizes = Counter()
    for member, patent_ids in patents_by_member.items():
        team_sizes.update(patent_ids)
        for patent in patent_ids:
            votes = (
                1000 * math.sqrt(len(patent_ids)) / (1 + (len(patent_ids) / 50) ** 2)
            )
            votes_by_patent[patent][labels[member]] += math.ceil(votes)
    for member, patent_ids in patents_by_member.items():
        label_scores = Counter()
        for patent in (patent for patent in patent_ids if team_sizes[patent] > 1):
            max_votes = max(votes_by_patent[patent].values())
            top_labels = [
                label
                for label, votes in votes_by_patent[patent].items()
                if votes == max_votes
            ]
            for label in (
                top_labels
                if len(top_labels) == 1
                else set(top_labels) & {labels[member]}
            ):
                label_scores[label] += math.ceil(
                    max_votes / (1 + (team_sizes[patent] / 50) ** 2)
                )
        assert label_scores[labels[member]] == max(label_scores.values(), default=0)


def test_communities_converge_with_high_modularity_and_are_smaller_than_components(
    spark, generated
):
    weights = shared_patents(portfolios(generated))
    result = networks.research_communities(spark, generated).collect()
    labels = {row.inventor_id: row.community_id for row in result}
    sizes = Counter(labels.values())
    volume = Counter()
    total_internal_weight = 0
    assert len(result) == len(weights)
    for member, community, size, cohesion in result:
        internal_weight = sum(
            w for dst, w in weights[member].items() if labels[dst] == community
        )
        assert (size, labels[community]) == (
            sizes[community],
            community,
        ) and community <= member
        weighted_degree = weights[member].total()
        assert cohesion == (
            pytest.approx(internal_weight / weighted_degree)
            if weighted_degree
            else None
        )
        volume[community] += weights[member].total()
        total_internal_weight += internal_weight
    modularity = total_internal_weight / volume.total() - sum(
        (v / volume.total()) ** 2 for v in volume.values()
    )
    assert modularity > 0.8
    assert_labels_converged(portfolios(generated), labels)
    assert max(sizes.values()) * 10 < max(map(len, components(weights)))


def test_empty_input_returns_no_communities(spark, empty):
    assert networks.research_communities(spark, empty).collect() == []
