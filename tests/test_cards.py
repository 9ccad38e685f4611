import pytest

from pitlens.operators import hands
from pitlens.sources.catalog import Catalog
from tests.support.compare import values
from tests.support.jobs import CATCH_UP, run
from tests.support.rows import make_card


def make_dealt_cards(ranks: str, recipient: str = "A", **fields) -> list[dict]:
    return [
        make_card(rank, 0, 200 - n, recipient_id=recipient, **fields)
        for n, rank in enumerate(ranks.split())
    ]


def test_computes_hand_totals_and_flags(catalog_of):
    ranks_by_hand = {
        ("natural", 0): "ACE KING",
        ("soft", 0): "ACE ACE NINE",
        ("hard", 0): "ACE KING FIVE",
        ("bust", 0): "KING QUEEN FIVE",
        ("split", 0): "EIGHT EIGHT",
        ("split", 1): "ACE TEN",
    }
    plays = [
        make_card(rank, 0, recipient_id=recipient_id, hand_index=hand_index)
        for (recipient_id, hand_index), ranks in ranks_by_hand.items()
        for rank in ranks.split()
    ]
    totals_df = hands.compute_hand_totals(catalog_of(play_events=plays).plays)
    flag_columns = ["is_soft", "is_bust", "is_pair", "is_natural"]
    assert values(totals_df, "recipient_id", "total", *flag_columns) == [
        ("bust", 25, False, True, False, False),
        ("hard", 16, False, False, False, False),
        ("natural", 21, True, False, False, True),
        ("soft", 21, True, False, False, False),
        ("split", 16, False, False, True, False),
        ("split", 21, True, False, False, False),
    ]
