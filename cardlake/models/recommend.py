"""Card recommendations based on each user's holdings and those of all other users.

Collectors focus on a few sets and acquire popular cards from the rest. The probability that a
user's next card is c, from set s, is therefore modelled as

    ((held in s - discount) * P(c | s) + (strength + discount * sets started) * P(c)) / (held + strength)

where P is a card's share of all holders. This is Pitman-Yor smoothing of the user's set distribution
towards the global one. ``discount`` and ``strength`` are fitted by leave-one-out likelihood.

Item-based collaborative filtering captures preferences that span sets: each held card votes for the
cards it co-occurs with most often. Votes enter the score with weight ``affinity``, fitted the same way.

Cards without votes are ordered by popularity, both within a set and across all sets that a user
hasn't started. A user's exact top k therefore either have votes or are in the first k + (cards held)
of those rankings, so the cost is linear in the holdings instead of users times cards.

Each started set thus provides k candidates that score at least as high as its card at rank k + (held in s).
The highest of these scores is the user's score threshold (``bar``). Sets and cards below it can't be in
the top k, and are pruned before the candidates are shuffled.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cardlake.functions.sql import named_exprs
from cardlake.models.evaluation import Evaluation
from cardlake.operators.cooccurrence import top_partners
from cardlake.operators.dedupe import top_per_key
from cardlake.operators.joins import explode_range, skew_join
from cardlake.operators.ordering import number_rows, scan_in_order
from cardlake.sources.scratch import materialize

_DISCOUNTS = (0.0, 0.3, 0.5, 0.7, 0.9)
_STRENGTHS = (0.5, 2.0, 8.0, 32.0)
_AFFINITIES = (0.0, 0.02, 0.05, 0.1, 0.2, 0.4, 0.6, 0.8)

# Maximum number of co-occurring partners per card, and minimum number of holders a pair must share.
MAX_PARTNERS = 10
MIN_SUPPORT = 3

# Number of most popular cards to broadcast.
LEADING_RANKS = 10_000

# Number of consecutive ranks in a set that share one join key.
_PAGE_SIZE = 32

_USER_CARD_KEY = ["user_id", "card_id"]

# Selects the 20% of user-card pairs that ``recommend_with_holdout`` holds out.
IS_HELD_OUT = "pmod(user_id, 5) = pmod(card_id, 5)"


class Recommender:
    """A recommendation model fitted to distinct ``user_id, card_id, card_set_id`` rows and the card table."""

    def __init__(self, holdings: DataFrame, cards: DataFrame):
        self._held = holdings
        self._cards = self._rank_cards(holdings, cards)
        set_stats = self._cards.groupBy("card_set_id").agg(
            *named_exprs(
                set_share="sum(share)", set_size="count(*)", best_share="max(share)"
            )
        )
        user_set_counts = holdings.groupBy("user_id", "card_set_id").agg(
            *named_exprs(in_set="count(*)")
        )
        self._begun = materialize(skew_join(user_set_counts, set_stats, "card_set_id"))
        self._users = materialize(
            self._begun.groupBy("user_id").agg(
                *named_exprs(n_held="sum(in_set)", n_sets="count(*)")
            )
        )
        self.discount, self.strength = self._fit()
        self._votes = self._count_votes()
        self.affinity = self._fit_affinity()

    def recommend(self, k: int) -> DataFrame:
        """Return ``user_id, place, card_id, score`` for the top ``k`` cards that each user doesn't hold."""
        users = self._users_with_bar(k)
        candidate_sets = skew_join(self._begun, users, "user_id").filter(
            f"{self._score(share='best_share')} >= bar"
        )
        set_candidates = (
            explode_range(
                candidate_sets,
                f"ceil(least(in_set + {k:d}, set_size) / {_PAGE_SIZE})",
                "page",
            )
            .join(
                self._cards.selectExpr("*", f"ceil(set_rank / {_PAGE_SIZE}) AS page"),
                ["card_set_id", "page"],
            )
            .filter(f"set_rank <= in_set + {k:d}")
        )
        vote_candidates = self._votes.filter("NOT is_held").join(
            self._begun, ["user_id", "card_set_id"], "left"
        )
        candidates = (
            skew_join(vote_candidates, users, "user_id")
            .selectExpr(
                *_USER_CARD_KEY, "bar", f"{self._score(votes='votes')} AS score"
            )
            .union(set_candidates.selectExpr(*_USER_CARD_KEY, "bar", self._score()))
            .union(
                self._popular(users, k).selectExpr(
                    *_USER_CARD_KEY, "bar", self._score(in_own_sets=False)
                )
            )
            .filter("score >= bar")
            .groupBy(*_USER_CARD_KEY)
            .agg(*named_exprs(score="max(score)"))
            .join(self._held, _USER_CARD_KEY, "anti")
        )
        recommendations = top_per_key(
            candidates, ["user_id"], ["score DESC", "card_id"], k
        )
        return recommendations.select("user_id", "place", "card_id", "score")

    def most_held(self, k: int) -> DataFrame:
        """Return the popularity baseline: the ``k`` most widely held cards that each user doesn't hold."""
        candidates = self._popular(self._users, k).join(
            self._held, _USER_CARD_KEY, "anti"
        )
        return top_per_key(candidates, ["user_id"], ["rank"], k)

    def _score(
        self, share: str = "share", votes: str = "0D", in_own_sets: bool = True
    ) -> str:
        """Build the SQL expression for a card's score. Thresholds reuse it, so rounding can't prune a tied card."""
        user_weight = (
            f"coalesce((in_set - {self.discount}D) / set_share, 0)"
            if in_own_sets
            else "0D"
        )
        total_weight = f"{user_weight} + {self.strength}D + {self.discount}D * n_sets"
        set_score = f"{share} * ({total_weight}) / (n_held + {self.strength}D)"
        return (
            f"{1 - self.affinity}D * {set_score} + {self.affinity}D * {votes} / n_held"
        )

    def _users_with_bar(self, k: int) -> DataFrame:
        """Return users with a threshold ``bar`` that ``k`` unheld cards reach, or 0 if no started set has that many."""
        cutoff_ranks = self._begun.selectExpr("*", f"in_set + {k:d} AS set_rank")
        cutoff_cards = skew_join(
            cutoff_ranks.join(self._cards, ["card_set_id", "set_rank"]),
            self._users,
            "user_id",
        )
        thresholds = cutoff_cards.groupBy("user_id").agg(
            *named_exprs(bar=f"max({self._score()})")
        )
        return materialize(
            self._users.join(thresholds, "user_id", "left").fillna({"bar": 0.0})
        )

    def _popular(self, users: DataFrame, k: int) -> DataFrame:
        """Join each user to the ``n_held + k`` most popular cards. The top ranks are hot keys, so they are broadcast."""
        user_ranks = explode_range(users, f"n_held + {k:d}", "rank")
        is_top_rank = col("rank") <= LEADING_RANKS
        top_cards = broadcast(self._cards.filter(is_top_rank))
        tail_cards = self._cards.filter(~is_top_rank)
        return user_ranks.join(top_cards, "rank").union(
            user_ranks.filter(~is_top_rank).join(tail_cards, "rank")
        )

    @staticmethod
    def _rank_cards(holdings: DataFrame, cards: DataFrame) -> DataFrame:
        """Compute each card's smoothed ``share`` of holders, its overall ``rank`` and its ``set_rank``."""
        holder_counts = holdings.groupBy("card_id").agg(
            *named_exprs(n_holders="count(*)")
        )
        weights = (
            cards.selectExpr("id AS card_id", "card_set_id")
            .join(holder_counts, "card_id", "left")
            .selectExpr(
                "card_id", "card_set_id", "coalesce(n_holders, 0) + 1 AS weight"
            )
        )
        ranked, _, metrics = number_rows(
            weights, ["-weight", "card_id"], "rank", total="coalesce(sum(weight), 1)"
        )
        ranked = ranked.selectExpr(
            "card_id", "card_set_id", "rank", f"weight / {metrics['total']} AS share"
        )
        return materialize(
            scan_in_order(ranked, ["card_set_id"], ["rank"], number="set_rank")
        )

    def _count_votes(self) -> DataFrame:
        """Sum the co-occurrence ``votes`` per user and card, for cards that are held (``is_held``) or received a vote.

        Each card's vote is split among its partners in proportion to their shared holders. For a held card,
        the user is left out of that count. Edges carry the partner's set and share, and every card has a
        zero-weight self-loop, so the large vote table needs no further join with the cards or holdings.
        """
        holdings = self._held.select(*_USER_CARD_KEY)
        partners = materialize(
            top_partners(holdings.toDF("basket", "item"), MAX_PARTNERS, MIN_SUPPORT)
        )
        edges = partners.select(
            *named_exprs(
                voter="item",
                card_id="partner",
                vote="n_both / sum(n_both) OVER (PARTITION BY item)",
                unaided=f"IF(n_both > {MIN_SUPPORT}, (n_both - 1) / (sum(n_both) OVER (PARTITION BY item) - 1), 0)",
            )
        )
        cards = self._cards.select("card_id", "card_set_id", "share")
        self_loops = cards.selectExpr(
            "*", "card_id AS voter", "0D AS vote", "0D AS unaided"
        )
        user_votes = skew_join(
            holdings.toDF("user_id", "voter"),
            edges.join(cards, "card_id").unionByName(self_loops),
            "voter",
        )
        is_held = "bool_or(voter = card_id)"
        agg_exprs = named_exprs(
            is_held=is_held, votes=f"IF({is_held}, sum(unaided), sum(vote))"
        )
        return materialize(
            user_votes.groupBy("user_id", *cards.columns).agg(*agg_exprs)
        )

    def _fit(self) -> tuple[float, float]:
        """Grid-search the discount and strength that maximise the leave-one-out likelihood of the held cards' sets."""
        grid = list(product(_DISCOUNTS, _STRENGTHS))
        log_likelihoods = [
            f"coalesce(sum(in_set * ln({_set_probability(*params)})), 0)"
            for params in grid
        ]
        scores = (
            skew_join(self._begun, self._users, "user_id")
            .selectExpr(*log_likelihoods)
            .first()
        )
        return max(zip(scores, grid, strict=True))[1]

    def _fit_affinity(self) -> float:
        """Grid-search the mixture weight for votes that maximises the leave-one-out likelihood of the held cards."""
        held_votes = self._votes.filter("is_held").join(
            self._begun, ["user_id", "card_set_id"]
        )
        probabilities = skew_join(held_votes, self._users, "user_id").selectExpr(
            f"{_set_probability(self.discount, self.strength)} * share / set_share AS by_sets",
            "coalesce(try_divide(votes, n_held - 1), 0) AS by_votes",
        )
        log_likelihoods = [
            f"coalesce(sum(ln({1 - affinity}D * by_sets + {affinity}D * by_votes)), 0)"
            for affinity in _AFFINITIES
        ]
        return max(
            zip(
                probabilities.selectExpr(*log_likelihoods).first(),
                _AFFINITIES,
                strict=True,
            )
        )[1]


def _set_probability(discount: float, strength: float) -> str:
    """Build the SQL expression for the probability of a held card's set, given the user's other cards."""
    discounted_count = f"greatest(in_set - 1 - {discount}D, 0)"
    prior_weight = f"{strength}D + {discount}D * (n_sets - int(in_set = 1))"
    return f"({discounted_count} + ({prior_weight}) * set_share) / (n_held - 1 + {strength}D)"


def recommend_with_holdout(
    holdings: DataFrame, cards: DataFrame, k: int = 10
) -> tuple[DataFrame, Evaluation]:
    """Recommend from the training pairs only, and count the top-``k`` hits of the model and baseline on held-out pairs."""
    holdings = materialize(holdings.select(*_USER_CARD_KEY, "card_set_id"))
    model = Recommender(holdings.filter(f"NOT {IS_HELD_OUT}"), cards)
    recommendations = materialize(model.recommend(k))
    hits = (
        holdings.filter(IS_HELD_OUT)
        .join(recommendations.select(*_USER_CARD_KEY, "score"), _USER_CARD_KEY, "left")
        .join(
            model.most_held(k).select(*_USER_CARD_KEY, "rank"), _USER_CARD_KEY, "left"
        )
        .selectExpr("count(score)", "count(rank)", "count(*)")
        .first()
    )
    return recommendations, Evaluation("recommendations", f"hits_in_top_{k}", *hits)
