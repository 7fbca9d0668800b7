"""Run the stages from the command line: ``python -m headroom settings.toml [--stage gold]``."""

from __future__ import annotations

import argparse
import logging

from headroom.config import Config
from headroom.jobs.stages import STAGES, run_stages
from headroom.market import Market
from headroom.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="headroom", description="From raw sales to potentials and allocations."
    )
    parser.add_argument(
        "config", help="a TOML file that sets at least raw_dir and lake_dir"
    )
    parser.add_argument("--stage", choices=STAGES, help="run only this stage")
    parser.add_argument(
        "--fresh",
        action="store_true",
        help="start at bronze even if the last run was interrupted",
    )
    args = parser.parse_args()
    config = Config.from_toml(args.config)
    if not config.lake_dir:
        parser.error(
            f"{args.config} does not set lake_dir, so the results would be lost"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headroom").setLevel(logging.INFO)
    with build_session() as spark:
        run_stages(Market(spark, config), args.stage, resume=not args.fresh)


if __name__ == "__main__":
    main()
