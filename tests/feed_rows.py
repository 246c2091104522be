"""Small made-up feed messages for tests: resends, a late row, corrections and an unknown monitor."""

import datetime as dt

FEED_SCHEMA = ("msg_id long, station_code string, monitor_id long, obs_ts timestamp, received_ts timestamp, "
               "co_raw string, avg8_raw string, flag_raw string, comment string, source string")
T0 = dt.datetime(2031, 1, 6, 0, 0)


def h(n, minutes=0, seconds=0):
    return T0 + dt.timedelta(hours=n, minutes=minutes, seconds=seconds)


def msg(msg_id, monitor, obs, recv, co="0.3", avg="0.3", flag="1", code="AAA0001", comment=None, source="live"):
    return (msg_id, code, monitor, obs, recv, co, avg, flag, comment, source)


def feed_rows():
    rows = [
        msg(1, 10, h(0), h(1), avg="0.5"),
        msg(2, 10, h(1), h(2), avg="0.7"),                       # alert: 0.5 (High) -> 0.7 (Very High)
        msg(3, 10, h(2), h(3), avg="0.65", co=" 0,3 "),
        msg(4, 10, h(3), h(4), avg="#DIV/0!", co="cal", flag="V"),
        msg(5, 11, h(0), h(1), avg="0.1", code=" aaa0001 "),
        msg(6, 11, h(1, seconds=7), h(2), avg="0.9", comment="it's (fine)"),
        msg(7, 99, h(0), h(1)),                                  # unknown monitor
        msg(8, 10, h(23), h(24), avg="0.2"),
        msg(9, 10, h(24), h(25), avg="0.8"),                     # alert across midnight
    ]
    rows.append(rows[2])                                         # exact resend
    rows.append(msg(20, 10, h(1), h(30), avg="0.55", source="correction"))   # removes the alert at h(1)
    rows.append(msg(21, 11, h(5), h(5 + 24 * 3), source="backfill"))        # late row
    rows.append(msg(22, 10, h(2), h(31), avg="0.66", source="correction"))  # now h(2) alerts from 0.55
    return rows


MONITORS = [(10, 1), (11, 1)]
