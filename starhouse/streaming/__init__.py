"""Streaming jobs."""

from starhouse.streaming.live_monthly_sales import start_live_monthly_sales
from starhouse.streaming.silver_sales_stream import start_silver_sales_stream

__all__ = ["start_live_monthly_sales", "start_silver_sales_stream"]
