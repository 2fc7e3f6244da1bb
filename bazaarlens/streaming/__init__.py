"""Process order events with Structured Streaming. The transformations also work on batch data."""
