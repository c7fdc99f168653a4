"""Shop-specific vocabulary shared by every job.

The back office stores labels in Traditional Chinese and encodes a few
business rules as magic values (a unit price of 0 is a gift, 10 is the
overseas shipping line).  They live here, in one object, so a different
shop can override them without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# The 22 counties of the customer-profile map, in display order.  Three
# cities use 台 and one county uses 臺; both spellings are accepted on input.
COUNTIES = (
    "台北市", "新北市", "基隆市", "宜蘭縣", "桃園市", "新竹市", "新竹縣", "苗栗縣",
    "台中市", "彰化縣", "南投縣", "雲林縣", "嘉義市", "嘉義縣", "台南市", "高雄市",
    "屏東縣", "花蓮縣", "臺東縣", "澎湖縣", "金門縣", "連江縣",
)

# Payment-status labels: paid, unpaid, transferred.
PAID = "已付款"
PAYMENT_STATUSES = ("已付款", "未付款", "已轉帳")

# Order-status labels: pending, shipped, completed, cancelled.
ORDER_STATUSES = ("待處理", "已配送", "已完成", "已取消")

# Payment-method labels: on delivery, credit card, ATM, store code.
PAYMENT_METHODS = ("到宅付款", "信用卡", "ATM", "超商代碼")

# Sign-up channels shown on the overview: own site, LINE, Facebook.
CHANNELS = ("First party", "LINE", "臉書")

# Member tier codes and their listing labels: regular, platinum; any other
# code (or none) is shown as gold.
TIER_LABELS = {"1": "一般", "5": "白金"}
TIER_DEFAULT = "黃金"

# Sex codes: '1' female, '2' male.  Dashboards show the English words, the
# listing and the user record show the Chinese characters, where anything
# but '1' is shown as male.
SEX_WORDS = {"1": "female", "2": "male"}
SEX_CHARS = {"1": "女"}
SEX_CHAR_DEFAULT = "男"

# Tag written next to LINE user ids for members with purchases
# ("collect the repurchase credit on the checkout page").
REPURCHASE_TAG = "結帳頁拿回購金"

# Contact columns removed from order exports before a brand report is shared.
EXPORT_CONTACT_COLUMNS = (
    "buyer", "buyer_phone", "email", "recipient", "recipient_phone",
    "invoice_recipient", "invoice_phone",
)


@dataclass(frozen=True)
class ShopConfig:
    """Business constants; the defaults are those of the original shop."""

    paid_status: str = PAID
    gift_price: int = 0
    shipping_price: int = 10
    brands: tuple[str, ...] = ("D", "Z", "C", "L")
    channels: tuple[str, ...] = CHANNELS
    counties: tuple[str, ...] = COUNTIES
    payment_statuses: tuple[str, ...] = PAYMENT_STATUSES
    order_statuses: tuple[str, ...] = ORDER_STATUSES
    payment_methods: tuple[str, ...] = PAYMENT_METHODS
    repurchase_tag: str = REPURCHASE_TAG
    order_page_size: int = 60
    member_page_size: int = 40
    ranking_size: int = 50
    restatement_days: int = 20
    age_band_width: int = 10
    age_bands: int = 10
    gap_bin_width: int = 10
    gap_bins: int = 73
    export_contact_columns: tuple[str, ...] = field(default=EXPORT_CONTACT_COLUMNS)


DEFAULT = ShopConfig()
