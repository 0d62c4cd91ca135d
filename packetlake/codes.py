"""Ledger entry type codes (``billt_id``) and the sets the report is built from.

The operators take these sets as parameters; the defaults below are the
business definitions of the game platform.
"""

from __future__ import annotations

# Recharge channels: online, bank card, manual.  Report column suffixes _1, _2, _3
# follow this order: _1 is type 1, _2 is type 42, _3 is type 2.
RECHARGE_ONLINE = 1
RECHARGE_BANK_CARD = 42
RECHARGE_MANUAL = 2
RECHARGE_CHANNELS = (RECHARGE_ONLINE, RECHARGE_BANK_CARD, RECHARGE_MANUAL)
RECHARGE_TYPES = (1, 2, 42)

# Withdrawals: 14 completed (amount only in the entry text); 11 frozen and 15
# refunded count as zero.
WITHDRAWAL_DONE = 14
WITHDRAWAL_ZEROED = (11, 15)

# Manual balance adjustment (either sign).
MANUAL_ADJUSTMENT = 7

# Entry types that mark a user active that day.
ACTIVE_TYPES = (3, 5, 24, 25, 32, 36, 41, 46)
# Reward entry types, and the commission subset of them.
REWARD_TYPES = (8, 9, 16, 19, 20, 21, 22, 23, 27, 28, 30, 31, 38, 43)
COMMISSION_TYPES = (8, 9, 31, 38)

# The 21 entry types reported one by one, in report column order.
REPORTED_TYPES = (40, 36, 37, 19, 20, 21, 22, 23, 16, 27, 28, 30, 43, 32, 44, 45, 8, 31, 9, 38, 7)

# Game packet types.
GAME_MINE = 1
GAME_BULL = 2
GAME_NO_GRAB = 3
GAME_WELFARE = 4
GAME_PREFIX = {GAME_MINE: "lei", GAME_BULL: "niu", GAME_NO_GRAB: "jin"}

# Sender entries that settle a packet: mine send, bull settlement, no-grab payout,
# no-grab send, welfare send.
SENDER_ENTRY_TYPES = (5, 25, 34, 41, 44)
# Grabber entries that settle a grab: mine grab, mine penalty, bull stake,
# bull settlement, welfare grab, no-grab grab.
GRABBER_ENTRY_TYPES = (3, 4, 24, 25, 45, 46)

MINE_GRAB = 3
MINE_PENALTY = 4
BULL_STAKE = 24
BULL_SETTLEMENT = 25
NO_GRAB_PAYOUT = 34
NO_GRAB_GRAB = 46
WELFARE_GRAB = 45
SLOT_BET = 36
SLOT_WIN = 37
BULL_FEE = 40
LUCKY_WHEEL = 32

# (game, grabber entry type) pairs that count as game volume.
GAME_VOLUME_PAIRS = ((GAME_MINE, MINE_GRAB), (GAME_BULL, BULL_SETTLEMENT), (GAME_NO_GRAB, NO_GRAB_GRAB))

# Segments of the report: all users, real players, house accounts.
SEGMENT_ALL = 1
SEGMENT_REAL = 2
SEGMENT_HOUSE = 3
SEGMENTS = (SEGMENT_ALL, SEGMENT_REAL, SEGMENT_HOUSE)

# Event codes of the landed tables.
EVENT_USERS = "sk_user_baseinfo"
EVENT_LEDGER = "sk_bill"
EVENT_RECHARGES = "sk_bill_recharge"
EVENT_PACKETS = "sk_redbonus"
EVENT_GRABS = "sk_redbonus_grab"
EVENT_CASH_DRAWS = "sk_finance_cash_draws"
EVENT_RECHARGE_ORDERS = "sk_finance_recharge"
REPLAY_SUFFIX = "_re_data"

# Default product code.
DEFAULT_APP_CODE = "rbx"

# Late-data allowance of the extractor and the stream de-duplication horizon.
LATENESS_SECONDS = 360
