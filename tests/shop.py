"""A synthetic four-order shop dataset, small enough to compute expected results by hand."""

from datetime import datetime
from decimal import Decimal


def at(timestamp: str | None) -> datetime | None:
    """Parse an ISO timestamp, defaulting the year to 2018 if it is omitted."""
    if timestamp is None:
        return None
    return datetime.fromisoformat(
        timestamp if timestamp[4] == "-" else f"2018-{timestamp}"
    )


def order(
    order_id,
    customer_id,
    status,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": at(purchased_at),
        "order_delivered_customer_date": at(delivered_at),
        "order_estimated_delivery_date": at(estimated_delivery),
    }


def update(update_id, updated_at, *order_args) -> dict:
    return {"update_id": update_id, "updated_at": at(updated_at)} | order(*order_args)


def line(
    order_id, order_item_id, product_id, seller_id, shipping_limit, price, freight
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": at(shipping_limit),
        "price": Decimal(price),
        "freight_value": Decimal(freight),
    }


def line_update(update_id, updated_at, *line_args, removed=False) -> dict:
    metadata = {
        "update_id": update_id,
        "updated_at": at(updated_at),
        "removed": removed,
    }
    return metadata | line(*line_args)


def payment(order_id, sequence_number, payment_type, amount) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": sequence_number,
        "payment_type": payment_type,
        "payment_value": Decimal(amount),
    }


def review(review_id, order_id, score, created_at, answered_at, message=None) -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_comment_message": message,
        "review_creation_date": at(created_at),
        "review_answer_timestamp": at(answered_at),
    }


def shop_tables() -> dict[str, list[dict]]:
    return {
        "customers": [
            {
                "customer_id": "c1",
                "customer_zip_code_prefix": "01037",
                "customer_state": "SP",
            },
            {"customer_id": "c2", "customer_state": "RJ"},
            {"customer_id": "c3"},
        ],
        "sellers": [
            {"seller_id": "s1", "seller_state": "SP"},
            {"seller_id": "s2", "seller_state": "MG"},
        ],
        "products": [
            {"product_id": "p1", "product_category_name": "livros"},
            {"product_id": "p2", "product_category_name": "jogos"},
            {"product_id": "p3"},
        ],
        "category_translation": [
            {
                "product_category_name": "livros",
                "product_category_name_english": "books",
            }
        ],
        "market_orders": [
            order("o1", "c1", "delivered", "01-05 23:00", "01-10 18:00", "01-10"),
            order("o2", "c2", "delivered", "01-20 10:00", "02-05 09:00", "02-01"),
            order("o3", "c2", "canceled", "01-25 08:00", None, "02-15"),
            order("o4", "c3", "created", "02-02 12:00"),
        ],
        "order_items": [
            line("o1", 1, "p1", "s1", "01-08", 100, 10),
            line("o1", 2, "p1", "s1", "01-08", 50, 5),
            line("o1", 3, "p2", "s2", "01-08", 30, 9),
            line("o2", 1, "p3", "s1", "2020-01-01", 80, 8),
            line("o3", 1, "p1", "s2", "01-30", 40, 4),
        ],
        "order_payments": [
            payment("o1", 1, "credit_card", 150),
            payment("o1", 2, "voucher", 54),
            payment("o2", 1, "boleto", 44),
            payment("o2", 2, "boleto", 44),
            payment("o3", 1, None, 44),
        ],
        "order_reviews": [
            review("r1", "o1", 3, "01-11", "01-12"),
            review("r2", "o1", 5, "01-13", "01-14", 'chegou, "ótimo"\nobrigado'),
            review("r3", "o2", 1, "02-06", "02-07"),
            review("r3", "o3", 2, "02-08", None),
        ],
        "geolocation": [
            {"geolocation_zip_code_prefix": "01037", "geolocation_lat": -23.5}
        ]
        * 2,
    }
