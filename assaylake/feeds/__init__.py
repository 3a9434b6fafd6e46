"""Validation rules and typed schemas for the sales, event and log feeds."""

from assaylake.feeds.events import EventFeed
from assaylake.feeds.feed import Feed
from assaylake.feeds.logs import LogFeed
from assaylake.feeds.sales import SalesFeed

SALES = SalesFeed()
EVENTS = EventFeed()
LOGS = LogFeed()
FEEDS = (SALES, EVENTS, LOGS)

__all__ = ["EVENTS", "FEEDS", "LOGS", "SALES", "Feed"]
