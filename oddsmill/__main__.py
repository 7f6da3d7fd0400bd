from oddsmill.cli import main

main()
