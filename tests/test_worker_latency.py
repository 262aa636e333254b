"""Tests that training iterations avoid TCP delays on the worker connection."""

import socket

from featuresweep.learners.sharding import BroadcastObject


def test_step_sets_tcp_nodelay_and_ignores_closed_and_unix_sockets(spark):
    step = BroadcastObject(spark, "a step").step(str.upper)

    def run_step(_):
        with socket.socket() as closed, socket.socket(
            socket.AF_UNIX
        ), socket.socket() as tcp:
            closed.close()
            return step(), bool(tcp.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY))

    assert spark.sparkContext.parallelize([0], 1).map(run_step).collect() == [
        ("A STEP", True)
    ]
