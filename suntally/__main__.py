from suntally.cli import main

main()
