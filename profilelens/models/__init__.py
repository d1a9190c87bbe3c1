"""Spark ML decision trees and random forests: training, persistence, inspection and tuning."""
